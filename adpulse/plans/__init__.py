"""Report plans: each function builds one lazy DataFrame from the ad tables."""
