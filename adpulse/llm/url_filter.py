"""Accepting or blocking URLs by rules, and by their characters where no rule fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import stored

# Letters and these marks are told apart, digits are one symbol, all else another.
MARKS = "/.-_?=&%#:"
SYMBOLS = 26 + len(MARKS) + 4  # with digit, other, start and end
DEPTH = 3
# Weight of the shorter context's estimate, in characters seen.
STRENGTH = 4.0


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, else null.

    A rule fits its host and all its subdomains when the path starts with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_grams(url: Column) -> Column:
    """Every character of a URL after its scheme with the DEPTH before it, as symbols."""
    text = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", ""))
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]", "0"), f"[^a-z0{MARKS.replace('-', '')}-]", "~")
    padded = F.encode(F.concat(F.lit("^" * DEPTH), text, F.lit("$")), "utf-8")  # all ASCII, so bytes are characters

    def grams(p: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.octet_length(p) - DEPTH), lambda i: F.substring(p, i, F.lit(DEPTH + 1)).cast("string"))

    # As the argument of a function of an array, the padded text is computed once, not for every character.
    return F.transform(F.array(padded), grams)[0]


def gram_ratios(grams: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``, the log of its last character's probability in
    accepted URLs over that in rejected ones.

    ``grams`` has the counts ``accepted`` and ``rejected`` per gram, zeros too. Each
    model mixes contexts of 0 to DEPTH characters: the estimate of each context
    counts against that of the next shorter one by how often it was seen. There
    are at most SYMBOLS ** (DEPTH + 1) grams however many URLs there are.
    """
    totals = grams.agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")).first()
    out, ratio = grams, F.lit(0.0)
    for model, sign in (("accepted", 1), ("rejected", -1)):
        last = Window.partitionBy(F.substring("gram", DEPTH + 1, 1))
        p = (F.sum(model).over(last) + 1) / F.lit((totals[model] or 0) + SYMBOLS)
        for depth in range(1, DEPTH + 1):
            context = F.substring("gram", DEPTH + 1 - depth, depth)
            with_last = F.substring("gram", DEPTH + 1 - depth, depth + 1)
            out = out.withColumns({
                f"seen_{model}": F.sum(model).over(Window.partitionBy(with_last)),
                f"all_{model}": F.sum(model).over(Window.partitionBy(context)),
                f"p_{model}": p,
            })
            out = out.withColumn(f"p_{model}", (F.col(f"seen_{model}") + STRENGTH * F.col(f"p_{model}")) / (F.col(f"all_{model}") + STRENGTH))
            p = F.col(f"p_{model}")
        ratio = ratio + sign * F.log(p)
    return out.select("gram", ratio.alias("ratio"))


def best_threshold(scored: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs in ``scored``.

    It maximises the sum of both classes' shares that fall on their side, over
    hundredths from -10 to 10, and lies in the middle of the gap there; 0 when a
    class is missing.
    """
    bins = scored.groupBy(F.floor(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)) * 100).alias("bin")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    below, every = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    gain = F.try_divide(F.coalesce(F.sum("bad").over(below), F.lit(0)), F.sum("bad").over(every)) - F.try_divide(
        F.coalesce(F.sum("good").over(below), F.lit(0)), F.sum("good").over(every)
    )
    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, "bin")) / 200
    best = bins.select(middle.alias("middle"), gain.alias("gain")).where("gain IS NOT NULL").orderBy(F.desc("gain"), F.abs("middle"), "middle").first()
    return best["middle"] if best else 0.0


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """A verdict on every URL: ``allow`` or ``block``.

    ``rules`` decide where one fits. The URLs they decide also train two character
    models, one of accepted and one of rejected URLs; a fifth of them sets the
    threshold. Every other URL is allowed if its log-likelihood ratio per
    character reaches it.

    Returns one row per row of ``pages``: page_id, host, path, rule, verdict, and
    score, that ratio. A null URL or one without ``://`` has an empty host and path,
    fits no rule, and is judged by what text it has. Only page_id and url are read.
    """
    url = F.col("url").cast("string")
    judged = pages.select("page_id", url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    allowed = [r for r, verdict in rules.items() if verdict == "allow"]
    judged = stored(
        judged.withColumns({
            "accepted": F.when(F.col("rule").isNotNull(), F.col("rule").isin(allowed)),
            "tuning": F.pmod(F.xxhash64("url"), F.lit(5)) == 0,
            "row": F.monotonically_increasing_id(),
        }), "urls",
    )

    each = judged.withColumn("gram", F.explode(url_grams(F.col("url"))))
    teaches = ~F.col("tuning") & F.col("accepted").isNotNull()
    grams = each.groupBy("gram").agg(
        F.count_if(teaches & F.col("accepted")).alias("accepted"), F.count_if(teaches & ~F.col("accepted")).alias("rejected")
    )
    ratios = gram_ratios(stored(grams, "url-grams"))
    # Bounded by the number of symbols, so it may be broadcast.
    scored = stored(
        each.join(F.broadcast(ratios), "gram")
        .groupBy("row", "page_id", "host", "path", "rule", "accepted", "tuning").agg(F.avg("ratio").alias("score")),
        "url-scores",
    )
    threshold = best_threshold(scored.where("tuning AND accepted IS NOT NULL"))
    allow = F.coalesce("accepted", F.col("score") >= threshold)
    return scored.select(
        "page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "score"
    )
