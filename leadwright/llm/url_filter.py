"""URL filter: host and path rules, and a character language-model ratio for all other URLs.

Rules allow or block hosts and parts of them. URLs that no rule fits are judged by how they are
spelt: two smoothed Markov models of variable order, one of accepted and one of rejected URLs, give
each character a probability after the up to three before it, and a URL's score is the mean
logarithm of their ratio. The limit is calibrated on URLs set aside from training.

Everything is a DataFrame expression. Characters fall into 32 classes, so the models have at most
32**3 contexts however large the corpus is, and can be sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadwright.functions.materialize import materialize

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# One digit to base 32 for each class of characters: letters, all digits, the signs that shape a
# URL, and "!" for anything else. The digit 0 stands before the first character.
CLASSES, CLASS_DIGITS = f"{LOWER}0.-/!", "123456789abcdefghijklmnopqrstuv"
CLASS_COUNT = 32
ORDER = 3
SET_ASIDE = 5  # one labelled URL in so many calibrates the limit
MOST_LOST = 0.01  # share of accepted URLs that the limit may block
WEIGHT_STEPS = 1_000_000  # per unit of a logarithm; whole numbers add up alike in any order
LIMIT_STEPS = 1000

# Words that addresses of gambling, pill, adult, spam and tracking pages commonly carry.
JUNK_WORDS = (
    "casino", "poker", "jackpot", "bets", "betting", "lottery", "pills", "pharmacy", "viagra", "adult", "porn",
    "xxx", "escort", "payday", "spam", "clickbait", "ads-", "adserver", "track", "warez", "torrent",
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, on paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith("host", F.lit(f".{self.host}"))
        return host & F.startswith("path", F.lit(self.path))


STANDARD_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def url_parts(url: str) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null and without ``://``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def of_longest_rule(rules: tuple[Rule, ...], value: str) -> Column:
    """``text`` or ``verdict`` of the longest rule that fits, or null."""
    longest = sorted(rules, key=lambda rule: len(rule.text), reverse=True)
    return F.coalesce(F.lit(None).cast("string"), *[F.when(rule.fits(), getattr(rule, value)) for rule in longest])


def class_runs(text: Column) -> Column:
    """For each character of ``text`` the run of ``ORDER + 1`` classes that ends with it, in base 32."""
    plain = F.translate(text, f"{UPPER}123456789", LOWER + "0" * 9)
    classes = F.translate(F.regexp_replace(plain, "[^a-z0./-]", "!"), CLASSES, CLASS_DIGITS)
    window = F.lit(f"(?=(.{{{ORDER + 1}}}))")
    return F.regexp_extract_all(F.concat(F.lit("0" * ORDER), classes), window, F.lit(1))


def with_runs(urls: DataFrame) -> DataFrame:
    """A row per character: ``context`` and ``last``, the classes before it and its own, as numbers.

    URLs without ``text`` keep one row with nulls.
    """
    run = F.conv("run", CLASS_COUNT, 10).cast("int")
    return (
        urls.withColumn("run", F.explode_outer(class_runs(F.col("text"))))
        .withColumn("context", F.floor(run / CLASS_COUNT).cast("int"))
        .withColumn("last", run % CLASS_COUNT)
        .drop("run", "text")
    )


def run_counts(labelled: DataFrame) -> DataFrame:
    """How often each character class follows each context in accepted and rejected URLs."""
    counts = [F.count_if(F.col("label") == label).alias(label) for label in (ALLOW, BLOCK)]
    return with_runs(labelled).filter("last IS NOT NULL").groupBy("context", "last").agg(*counts)


def _mixed(label: str) -> Column:
    """Probabilities after a context: its own counts, plus the shorter context's probabilities
    weighed by how many classes followed. A context never seen has the shorter one's."""
    kinds, total = F.col(f"{label}_kinds"), F.col(f"{label}_total")
    mixed = F.zip_with(
        f"{label}_counts", f"{label}_lower", lambda count, share: (count + kinds * share) / (total + kinds)
    )
    return F.when(total > 0, mixed).otherwise(F.col(f"{label}_lower")).alias(label)


def context_weights(counts: DataFrame) -> DataFrame:
    """``context`` and ``weights``: for each class, how much likelier it is in rejected URLs.

    There is a row for every context, seen or not, and ``weights`` are logarithms.
    """
    spark = counts.sparkSession
    even = F.array_repeat(F.lit(1.0 / CLASS_COUNT), CLASS_COUNT)
    models = spark.range(1).select(F.col("id").cast("int").alias("context"), even.alias(ALLOW), even.alias(BLOCK))
    for order in range(ORDER + 1):
        contexts = CLASS_COUNT**order
        follows = [F.col("last") == last for last in range(CLASS_COUNT)]
        seen = counts.groupBy((F.col("context") % contexts).alias("context")).agg(
            *[F.sum(label).alias(f"{label}_total") for label in (ALLOW, BLOCK)],
            *[
                F.array(*[F.sum(F.when(this, F.col(label)).otherwise(0)) for this in follows]).alias(f"{label}_counts")
                for label in (ALLOW, BLOCK)
            ],
        )
        for label in (ALLOW, BLOCK):
            kinds = F.size(F.filter(f"{label}_counts", lambda count: count > 0))
            seen = seen.withColumn(f"{label}_kinds", kinds)
        lower = models.select(
            F.col("context").alias("shorter"), *[F.col(label).alias(f"{label}_lower") for label in (ALLOW, BLOCK)]
        )
        models = (
            spark.range(contexts)
            .select(F.col("id").cast("int").alias("context"))
            .withColumn("shorter", F.col("context") % max(1, contexts // CLASS_COUNT))
            .join(seen, "context", "left")
            .join(lower, "shorter")
            .select("context", _mixed(ALLOW), _mixed(BLOCK))
        )
    weights = F.zip_with(BLOCK, ALLOW, lambda rejected, accepted: F.round(WEIGHT_STEPS * F.log(rejected / accepted)))
    return models.select("context", weights.cast("array<bigint>").alias("weights"))


def with_scores(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """``urls`` with ``score`` in place of ``text``: the mean weight of its characters, 0 without any.

    ``text`` must follow from the other columns, as rows that agree in these are added up together
    and repeated at the end. Characters are added up before anything is shuffled.
    """
    kept = [column for column in urls.columns if column != "text"]
    # The weights of 32**3 contexts take 8 MB.
    weighed = with_runs(urls.withColumn("characters", F.length("text"))).join(F.broadcast(weights), "context", "left")
    summed = weighed.groupBy(*kept, "characters").agg(
        F.sum(F.col("weights")[F.col("last")]).alias("sum"), F.count(F.lit(1)).alias("rows")
    )
    copies = (F.col("rows") / F.greatest("characters", F.lit(1))).cast("int")
    score = F.coalesce(F.col("sum") / (F.col("rows") * WEIGHT_STEPS), F.lit(0.0))
    return summed.select(*kept, score.alias("score"), F.explode(F.array_repeat(F.lit(1), copies)).alias("_")).drop("_")


def highest_harmless_score(accepted: DataFrame, weights: DataFrame) -> DataFrame:
    """One row: the score that all but ``MOST_LOST`` of these accepted URLs stay within, at least 0."""
    steps = F.ceil(F.col("score") * LIMIT_STEPS).alias("step")
    counts = with_scores(accepted, weights).groupBy(steps).agg(F.count(F.lit(1)).alias("urls"))
    return counts.select((F.greatest(F.percentile("step", 1 - MOST_LOST, F.col("urls")), F.lit(0.0)) / LIMIT_STEPS).alias("limit"))


def url_verdicts(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: tuple[Rule, ...] = STANDARD_RULES,
    junk_words: tuple[str, ...] = JUNK_WORDS,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` per page.

    The longest rule that fits decides. Other URLs are blocked when their ``score`` is above the
    limit; pages that a rule judges have no score. The models learn from all pages: rejected are
    URLs that a rule blocks or that hold a junk word, accepted are all others. Without URLs of both
    kinds, those that no rule fits are allowed.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Repeated rows
    count and return once per row, whatever their id; an empty table gives no rows.
    """
    host, path = url_parts(url_col)
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = parts.select(
        "*", of_longest_rule(rules, "text").alias("rule"), of_longest_rule(rules, "verdict").alias("ruled")
    )
    text = F.concat("host", "path")
    junk = F.lower(text).rlike("|".join(word.replace(".", "[.]") for word in junk_words)) if junk_words else F.lit(False)
    label = F.when(junk | F.coalesce(F.col("ruled") == BLOCK, F.lit(False)), BLOCK).otherwise(ALLOW)
    labelled = judged.select("host", "path", text.alias("text"), label.alias("label")).filter("text <> ''")
    set_aside = F.crc32(F.col("text").cast("binary")) % SET_ASIDE == 0

    weights = materialize(context_weights(materialize(run_counts(labelled.filter(~set_aside)))))
    limit = highest_harmless_score(labelled.filter(set_aside & (F.col("label") == ALLOW)), weights).first()["limit"]
    both = labelled.agg(F.count_distinct("label")).first()[0] == 2

    open_text = F.when(F.col("ruled").isNull(), text).otherwise("")
    scored = with_scores(judged.withColumn("text", open_text), weights)
    by_score = F.when(F.col("score") > limit, BLOCK).otherwise(ALLOW) if both and limit is not None else F.lit(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", by_score).alias("verdict"),
        F.when(F.col("ruled").isNull(), F.col("score")).alias("score"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return url_verdicts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
