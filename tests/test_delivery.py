from datetime import date

from adpulse.plans.delivery import campaign_delivery_anomalies
from tests.fixture_tables import fixture_tables


def test_stops_and_peaks_are_reported(spark):
    # Made-up deliveries: campaign 10 serves 12 impressions a day, 40 on the 9th day and none after it.
    served = [(day, 12) for day in range(1, 9)] + [(9, 40)]
    rows = [f"{day * 100 + i},10,1,2024-10-{day:02} 0{i % 10}:00:00,0.1,mobile" for day, n in served for i in range(n)]
    # Campaign 11 sets the last day of the table; campaign 99 is unknown.
    rows += ["5000,11,1,2024-10-12 00:00:00,0.1,mobile", "5001,99,1,2024-10-01 00:00:00,0.1,mobile", rows[0], rows[0]]
    header = "impression_id,campaign_id,user_id,impression_time,impression_cost,device_type"
    t = fixture_tables(spark, impressions="\n".join([header, *rows]) + "\n")
    found = sorted(tuple(r) for r in campaign_delivery_anomalies(t).collect())
    assert found == [(10, date(2024, 10, 9), 40, 12), *((10, date(2024, 10, day), 0, 12) for day in (10, 11, 12))]
    assert campaign_delivery_anomalies(t, min_change=13).count() == 1
