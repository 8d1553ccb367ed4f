"""Perplexity-based quality filtering using a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, percentile_approx

from kilotrace.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_documents,
    materialize,
    measured,
    exclude_documents,
)
from kilotrace.llm.kneser_ney import compute_perplexity, train
from kilotrace.operators.joins import lookup_join, adaptive_semi_join

_HOLDOUT_PREDICATE = "pmod(text_hash, 5) = 0"


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    quantile: float = 0.95,
    margin: float = 1.25,
    allowance_nats: float = 200.0,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``perplexity``, ``threshold`` and ``accepted`` for each row.

    The model is trained on 80% of the documents whose ``doc_id`` is in ``trusted_ids``. The other 20% are held
    out for calibration: each language's threshold is ``margin`` times the ``quantile`` of its holdout
    perplexities. A language with no holdout documents uses its median perplexity instead, and null is treated
    as a separate language. A text may exceed the threshold by ``allowance_nats`` in total, roughly the cost of
    one address or code, so that a single such string does not cause a short text to be rejected.

    Null and empty texts have a null perplexity and are rejected. Duplicates count once towards the quantiles.
    """
    trusted = (
        trusted_ids.selectExpr("bigint(doc_id) AS doc_id", "true AS trusted")
        .dropna()
        .distinct()
    )
    texts = select_keyed_documents(documents, col("lang").cast("string").alias("lang"))
    model = train(
        adaptive_semi_join(texts, trusted, ["doc_id"]).filter(
            f"NOT {_HOLDOUT_PREDICATE}"
        ),
        order,
    )
    scores = materialize(compute_perplexity(texts, model))

    samples = lookup_join(scores, measured(trusted), ["doc_id"], "left").selectExpr(
        "lang",
        "text_hash",
        "perplexity",
        f"if(trusted AND {_HOLDOUT_PREDICATE}, perplexity, NULL) AS held_out",
    )
    baseline = coalesce(
        percentile_approx("held_out", quantile), percentile_approx("perplexity", 0.5)
    )
    thresholds = materialize(
        samples.distinct().groupBy("lang").agg((margin * baseline).alias("threshold"))
    )
    accepted_sql = f"coalesce(n_bytes * ln(perplexity / threshold) <= {allowance_nats}, false) AS accepted"
    with_thresholds = lookup_join(scores, measured(thresholds), ["lang"])
    return with_thresholds.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "lang", "perplexity", "threshold", accepted_sql
    )


def drop_low_quality(
    documents: DataFrame, trusted_ids: DataFrame, **kwargs
) -> DataFrame:
    """Return the rows accepted by :func:`classify_quality`, preserving all columns."""
    classified = classify_quality(documents, trusted_ids, **kwargs)
    return exclude_documents(documents, materialize(classified.filter("NOT accepted")))
