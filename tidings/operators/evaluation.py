"""Evaluate the scorer and keywords against reader ratings, across thresholds and across text variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings import schemas, settings
from tidings.functions import text
from tidings.functions.measures import sum_where
from tidings.functions.nulls import all_not_null
from tidings.operators import articles
from tidings.operators.articles import SelectionConfig
from tidings.operators.scoring import RuleScorer, Scorer

_HTML_TAG = r"<[A-Za-z/][^>]*>"


def confusion_matrix(ratings: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute counts and shares for all nine combinations of reader rating and predicted label.

    On the diagonal, the shares are the label's recall and precision.
    """
    rated = ratings.filter(all_not_null("rating"))
    predictions = scorer.judge(rated).select("rating", "sentiment", F.lit(1).alias("n"))
    labels = F.lit(list(settings.LABELS))
    label_pairs = (
        ratings.sparkSession.range(1)
        .select(F.explode(labels).alias("rating"))
        .select("rating", F.explode(labels).alias("sentiment"), F.lit(0).alias("n"))
    )
    pair_counts = (
        predictions.union(label_pairs)
        .groupBy("rating", "sentiment")
        .agg(F.sum("n").alias("n_rows"))
    )
    return pair_counts.withColumns(
        {
            f"share_of_{axis}": F.try_divide(
                "n_rows", F.sum("n_rows").over(Window.partitionBy(axis))
            )
            for axis in ("rating", "sentiment")
        }
    )


def reader_agreement(ratings: DataFrame) -> DataFrame:
    """Compute inter-rater agreement for each label.

    This is the baseline for :func:`confusion_matrix`. For articles rated more than once, each rating
    contributes the fraction of the other ratings that agree with it. The fractions are derived from
    the article's three label counts, which avoids a self-join.
    """
    label_counts = (
        F.struct(
            F.lit(label).alias("rating"),
            F.count_if(F.col("rating") == label).alias("n"),
        )
        for label in settings.LABELS
    )
    by_article = (
        ratings.filter(all_not_null("rating"))
        .groupBy("id")
        .agg(
            (F.count("*") - 1).alias("n_others"),
            F.array(*label_counts).alias("tallies"),
        )
    )
    n = F.col("n")
    n_compared = sum_where(F.col("n_others") > 0)
    agreement_sum = F.sum(n * F.try_divide(n - 1, "n_others"))
    return (
        by_article.select("n_others", F.inline("tallies"))
        .filter(n > 0)
        .groupBy("rating")
        .agg(
            F.sum(n).alias("n_ratings"),
            n_compared.alias("n_compared"),
            F.try_divide(agreement_sum, n_compared).alias("agreement"),
        )
    )


def keyword_precision(
    ratings: DataFrame, keywords: Sequence[str] = settings.KEYWORDS
) -> DataFrame:
    """Compute each keyword's precision against reader relevance labels, and the impact of removing it.

    ``n_relevant_lost`` and ``n_irrelevant_saved`` count the labelled rows that no other keyword matches.
    """
    labelled = articles.with_search_text(ratings.filter(all_not_null("relevant")))
    matches = text.keyword_matches(F.col("searched"), keywords).alias("matches")
    pattern_counts = labelled.groupBy(matches, "relevant").agg(F.count("*").alias("n"))
    # A zero-count placeholder ensures every keyword gets a row, even if it never matches.
    all_keywords = F.lit(text.normalize_keywords(keywords)).cast("array<string>")
    placeholder = ratings.sparkSession.range(1).select(
        all_keywords, F.lit(False), F.lit(0)
    )
    matched_keywords = F.array_compact("matches")
    is_relevant = F.col("relevant")
    is_sole_match = F.col("is_sole")
    return (
        pattern_counts.union(placeholder)
        .select(
            "relevant",
            "n",
            (F.size(matched_keywords) == 1).alias("is_sole"),
            F.explode(matched_keywords).alias("keyword"),
        )
        .groupBy("keyword")
        .agg(
            F.sum("n").alias("n_judged"),
            F.try_divide(sum_where(is_relevant), F.sum("n")).alias("share_relevant"),
            sum_where(is_sole_match & is_relevant).alias("n_relevant_lost"),
            sum_where(is_sole_match & ~is_relevant).alias("n_irrelevant_saved"),
        )
    )


def threshold_sweep(ratings: DataFrame, scorer: RuleScorer) -> DataFrame:
    """Compute label counts and accuracy against reader ratings for each threshold from 0.01 to 0.99.

    Articles are scored once and aggregated into a histogram of at most 600 bins, which is used to
    evaluate every threshold.
    """
    scored = scorer.with_score(ratings.filter(all_not_null("rating")))
    score_bin = F.call_function(
        "div", F.round(F.col("score") * 10_000).cast("long"), F.lit(100)
    )
    histogram = scored.groupBy("rating", score_bin.alias("hundredths")).agg(
        F.count("*").alias("n")
    )
    # A zero-count placeholder ensures every threshold gets a row, even if there are no ratings.
    placeholder = ratings.sparkSession.range(1).select(
        F.lit(settings.NEUTRAL), F.lit(0), F.lit(0)
    )
    threshold = F.col("threshold_pct")
    label = (
        F.when(F.col("hundredths") >= threshold, settings.BULLISH)
        .when(F.col("hundredths") <= -threshold, settings.BEARISH)
        .otherwise(settings.NEUTRAL)
    )
    sweep = (
        histogram.union(placeholder)
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("threshold_pct")
        .agg(
            *(
                sum_where(label == name).alias(f"n_{name.lower()}")
                for name in settings.LABELS
            ),
            F.try_divide(sum_where(label == F.col("rating")), F.sum("n")).alias(
                "accuracy"
            ),
        )
    )
    accuracy_rank = F.row_number().over(
        Window.orderBy(F.desc("accuracy"), "threshold_pct")
    )
    return sweep.withColumn("is_best", accuracy_rank == 1)


def text_choice_effect(
    entries: DataFrame,
    scorer: RuleScorer,
    selection: SelectionConfig = SelectionConfig(),
) -> DataFrame:
    """Compare published labels with those from titles only, full summaries and HTML-stripped summaries.

    A variant is scored only where its text differs from the published text.
    """
    relevant = selection.relevant(entries)
    published = articles.first_per_id(
        relevant.select("id", *schemas.ENTRY_POSITION_COLUMNS, "title", "summary")
    )
    summary = F.col("summary")
    truncated_summary = F.col("cut")
    texts = published.select("title", summary, selection.cut(summary).alias("cut"))
    scored = scorer.with_score(
        texts, "standard", text.article_text(summary=truncated_summary)
    )
    stripped_summary = selection.cut(F.regexp_replace(summary, _HTML_TAG, " "))
    plain_summary = F.when(summary.contains("<"), stripped_summary).otherwise(
        truncated_summary
    )
    summaries = {
        "title_only": F.lit(None).cast("string"),
        "uncut": summary,
        "no_markup": F.col("untagged"),
    }

    def build_variant(name: str, variant_summary: Column) -> Column:
        content = F.when(
            ~variant_summary.eqNullSafe(truncated_summary),
            text.article_text(summary=variant_summary),
        )
        return F.struct(F.lit(name).alias("variant"), content.alias("content"))

    variants = F.array(
        *(
            build_variant(name, variant_summary)
            for name, variant_summary in summaries.items()
        )
    )
    exploded = scored.withColumn("untagged", plain_summary).select(
        "standard", F.inline(variants)
    )
    rescored = scorer.with_score(exploded, "changed", F.col("content"))
    text_differs = F.col("content").isNotNull()
    to_label = scorer.thresholds.label
    return rescored.groupBy(
        "variant",
        to_label(F.col("standard")).alias("standard_sentiment"),
        to_label(
            F.when(text_differs, F.col("changed")).otherwise(F.col("standard"))
        ).alias("variant_sentiment"),
    ).agg(F.count("*").alias("n_articles"))
