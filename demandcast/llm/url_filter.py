"""URL filter: rules for hosts and paths first, then logistic regression on character n-grams.

A rule names a host and a path, and fits that host and its subdomains if the url's path
starts with the rule's; the longest rule that fits decides.  All other urls get the verdict of
a model on hashed character n-grams of host and path, trained on a small labelled table.

Defined cases: a null url, or one without `://`, has an empty host and path; no rule fits it
and the model judges it by its intercept.  A host with a port keeps the port.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (host, path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Names, and words in names, of sites that text corpora leave out: gambling, adult, pill, loan, forgery and link-farm sites.
BLOCKED_WORDS = """adult betting bets cams casino crack escort gambling jackpot keygen linkfarm lottery payday pills poker
    porn replica roulette sex slots spam viagra warez xxx casino-gold best-casino online-casino poker-win win-big-jackpot
    free-slots sports-bets free-bets betting-tips adult-video xxx-cams hot-porn sexy-dates cheap-pills buy-meds-cheap
    spam-links link-farm spam-farm farm-of-links payday-loan-cash get-rich-quick replica-watches crack-keygen""".split()
#: The same for ordinary sites.
ALLOWED_WORDS = """art astronomy bakery birds books bridge camera castle chess church city clothes cooking council daily
    dental essex farm forum garden government health hiking history hotel kitchen law library letters linguistics market
    maths mother museum music news northern parish physics radio recipes school science software sport station theatre
    train travel university village water weather writing daily-news garden-blog university-library software-docs
    city-museum hiking-forum science-journal travel-notes village-school health-guide music-review sport-results
    art-gallery parish-news chess-club encyclopedia""".split()
#: How a word becomes a site name.  Both kinds share these parts, so that the model learns nothing from them.
NAMES = ("{}", "best-{}", "{}-online", "online-{}", "my{}", "{}club", "{}-city", "free-{}", "the{}shop", "{}-{}", "online-{}-{}")
#: Share of urls to block among those that no rule decides.
BLOCKED_SHARE = 0.05
#: Prefixes, endings and paths that both kinds share, so that the model learns nothing from them.
PREFIXES = ("", "www.", "blog.", "m.", "shop.")
ENDINGS = ("example", "example.com", "example.org", "example.net")
PATHS = ("/", "/en/12", "/de/345.html", "/fr/7/", "/es/981", "/2021/05/page", "/index.html")


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """Struct of the longest fitting rule (`rule`, `verdict`), or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _ngrams(text: Column, mark: str, sizes: tuple = (3, 4, 5)) -> Column:
    """Character n-grams of a text between two marks that also tell host from path."""
    marked = F.concat(F.lit(mark), text, F.lit(mark))
    parts = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))),
                         lambda i, n=n: F.concat(F.lit(mark), F.substring(marked, i, F.lit(n)))) for n in sizes]
    return F.concat(*parts)


def with_features(urls: DataFrame, url: str = "url") -> DataFrame:
    host, path = split_url(url)
    return (urls.withColumn("host", host).withColumn("path", path)
            .withColumn("_grams", F.concat(_ngrams(F.col("host"), "^"), _ngrams(F.col("path"), "/"))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table that comes with the library: every word in all kinds of site names."""
    rows = [(f"http://{prefix}{name.format(word, words[i - 5])}.{ENDINGS[(i + j + k) % len(ENDINGS)]}{PATHS[(i + 2 * j + k) % len(PATHS)]}",
             blocked)
            for words, blocked in ((BLOCKED_WORDS, 1.0), (ALLOWED_WORDS, 0.0))
            for i, word in enumerate(words) for j, name in enumerate(NAMES)
            for k, prefix in enumerate(PREFIXES)]
    return spark.createDataFrame(rows, "url string, blocked double")


def train(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fits the model on (url, blocked); the table should be small, since each pass reads it again."""
    share = F.avg("blocked").over(Window.partitionBy())
    rows = with_features(labelled.coalesce(1)).withColumn("_weight", F.when(F.col("blocked") == 1, 0.5 / share)
                                                          .otherwise(0.5 / (1 - share)))
    # Without standardisation the penalty falls on n-grams of single names, and shared ones carry the model.
    steps = [HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features, binary=True),
             LogisticRegression(featuresCol="_features", labelCol="blocked", weightCol="_weight", regParam=1e-5,
                                maxIter=100, standardization=False)]
    return Pipeline(stages=steps).fit(rows)


def judge(urls: DataFrame, model: PipelineModel, url: str = "url", rules: tuple = RULES,
          blocked_share: float = BLOCKED_SHARE) -> DataFrame:
    """Adds host, path, rule, verdict (allow or block) and block_probability.

    Both kinds weigh the same in training, but only about `blocked_share` of the urls to judge are
    bad, so the model's odds are weighed by that share: a name that tells nothing is allowed.
    """
    scored = model.transform(with_features(urls, url))
    blocked, allowed = [p * share for p, share in zip(
        (vector_to_array("probability")[1], vector_to_array("probability")[0]), (blocked_share, 1 - blocked_share))]
    probability = blocked / (blocked + allowed)
    return (scored.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("block_probability", probability)
            .withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", F.when(probability > 0.5, "block").otherwise("allow")))
            .drop("_grams", "_features", "rawPrediction", "probability", "prediction", "_rule"))
