"""Score the quality of documents from their text and from where they come.

A logistic regression on simple text measures gives the evidence of a document
itself.  The share of good documents at its site and in its section of the site
gives the prior.  Shares are posteriors under a Beta prior: a section leans on its
site and a site on the corpus, the more so the fewer labels it has, and how much is
estimated from how far sites really differ (empirical Bayes).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.language import held_out
from ledgerline.llm.scratch import Scratch

#: Bounds of the strength of a prior, in labels.
WEAKEST, STRONGEST = 2.0, 1_000.0
KEEP_FROM = 0.5

MEASURES = ("length", "upper", "marks", "bars", "digits", "distinct", "word_chars", "line_chars", "repeats")


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, site, section`` and the measures of each text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.col("source").alias("site"), F.col("lang").alias("section"), text.alias("text"), F.split(text, r"[ \n]+").alias("words"))
    chars, words = F.char_length("text"), F.size("words")

    def share(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / F.greatest(chars, F.lit(1))

    return rows.select(
        "doc_id",
        "site",
        "section",
        F.log1p(chars).alias("length"),
        share(r"\p{Lu}").alias("upper"),
        share("!").alias("marks"),
        share(r"\|").alias("bars"),
        share("[0-9]").alias("digits"),
        (F.size(F.array_distinct("words")) / words).alias("distinct"),
        (chars / words).alias("word_chars"),
        F.log1p(chars / (1 + F.regexp_count("text", F.lit("\n")))).alias("line_chars"),
        (F.size(F.array_distinct("words")) / F.sqrt(words)).alias("repeats"),
    )


def prior_strength(groups: DataFrame, overall: float) -> float:
    """Labels that the common share is worth, by the method of moments: the less the
    groups (``good`` of ``labels``) differ beyond chance, the more."""
    rate = F.col("good") / F.col("labels")
    found = groups.agg(
        F.sum(F.col("labels") * (rate - overall) ** 2).alias("squares"), F.sum("labels").alias("labels"),
        F.count("*").alias("groups"), F.sum(F.col("labels") ** 2).alias("square_sizes"),
    ).first()
    even = overall * (1 - overall)
    if not found.groups or found.groups < 2 or not even:
        return STRONGEST
    between = (found.squares - (found.groups - 1) * even) / (found.labels - found.square_sizes / found.labels)
    return min(STRONGEST, max(WEAKEST, even / between - 1)) if between > 0 else STRONGEST


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each document is good, and whether it is ``kept``.

    Reads ``doc_id, text, source, lang`` of ``docs`` and ``doc_id, quality`` of
    ``labels`` (1 good, 0 bad, null ignored).  Returns ``doc_id, text_score,
    prior, quality, kept``.  Documents without a source or language share a group of
    their own.  Without labels of both kinds every document gets 0.5 and is kept.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    measured = scratch.store(text_measures(docs), "measures")
    known = measured.join(
        labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label")), "doc_id"
    )
    overall = known.agg(F.avg("label").alias("share")).first().share
    if overall is None or overall in (0.0, 1.0):
        same = F.lit(0.5)
        return measured.select("doc_id", same.alias("text_score"), same.alias("prior"), same.alias("quality"), F.lit(True).alias("kept"))

    assemble = VectorAssembler(inputCols=list(MEASURES), outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features").fit(assemble.transform(known))
    model = LogisticRegression(labelCol="label", regParam=0.001).fit(scale.transform(assemble.transform(known)))
    scored = model.transform(scale.transform(assemble.transform(measured)))

    counts = (F.sum("label").alias("good"), F.count("*").alias("labels"))
    sections = scratch.store(known.groupBy("site", "section").agg(*counts), "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("labels").alias("labels"))
    site_weight, section_weight = prior_strength(sites, overall), prior_strength(sections, overall)
    sites = sites.select(
        F.col("site").alias("at"), ((F.col("good") + site_weight * overall) / (F.col("labels") + site_weight)).alias("site_share")
    )
    sections = sections.withColumnsRenamed({"site": "of", "section": "part"})
    site_share = F.coalesce("site_share", F.lit(overall))
    good, n = (F.coalesce(c, F.lit(0)) for c in ("good", "labels"))
    return (
        scored.join(sites, F.col("site").eqNullSafe(F.col("at")), "left")
        .join(sections, F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part")), "left")
        .select(
            "doc_id",
            vector_to_array("probability")[1].alias("text_score"),
            ((good + section_weight * site_share) / (n + section_weight)).alias("prior"),
        )
        .withColumn("logit", _logit(F.col("text_score")) + _logit(F.col("prior")) - _logit(F.lit(overall)))
        .select("doc_id", "text_score", "prior", (1 / (1 + F.exp(-F.col("logit")))).alias("quality"))
        .withColumn("kept", F.col("quality") >= KEEP_FROM)
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document of a folder, learned from the labels of those not
    held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs, labels.where(~held_out())).withColumn("held_out", held_out())
