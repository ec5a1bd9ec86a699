"""Detects PII by weak supervision, using only built-in DataFrame functions.

Regex patterns extract candidate spans, and regex, gazetteer and context labeling functions vote on each one.
Vote patterns are counted across the corpus, giving at most roughly ten thousand distinct rows. These counts are
used to estimate each labeling function's reliability by expectation-maximisation and to train a logistic
classifier, which then scores every span as a column expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm import label_model, pii_rules
from playlake.llm.frames import KeyedFrame, StagingTables, keep
from playlake.llm.pii_rules import DETECTORS, PRIOR_RELIABILITY

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class PiiResult:
    """The ``documents`` annotated with PII spans, and the estimated ``reliabilities`` of the labeling functions."""

    documents: DataFrame
    reliabilities: dict[str, float]


def detect_pii(docs: DataFrame, threshold: float = 0.6) -> PiiResult:
    """Add a ``spans`` column with the PII detected in each ``text``, overwriting any column of that name.

    A span has ``start``, exclusive ``end`` (both in code points), ``kind``, ``base`` and ``probability``.
    Base spans are email addresses, IPv4 addresses, card numbers and international phone numbers that pass
    validation. They are always kept, even if they overlap. Any other span needs a probability above
    ``threshold`` and must not overlap a base span. Spans are sorted by start, then by ``DETECTORS`` order.

    Null or empty texts have no spans, and runtime is linear in text length. Each row gets its own result,
    regardless of its id. With few or no candidates, the labeling functions keep their prior reliabilities.
    """
    keyed_docs = KeyedFrame(docs)
    with StagingTables() as staging:
        candidates = staging.store(
            _apply_labeling_functions(_extract_candidates(keyed_docs.select("text")))
        )
        reliabilities, probability = _fit_span_classifier(candidates)
        accepted = candidates.withColumn("probability", probability).filter(
            F.col("base") | (probability > threshold)
        )
        spans = keep(_collect_spans(accepted))
    documents = keyed_docs.attach(spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return PiiResult(documents, reliabilities)


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the ``spans`` in ``text`` with its kind in brackets, merging overlapping spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        appended = F.concat(acc["text"], gap, F.format_string("[%S]", span["kind"]))
        redacted = F.when(span["start"] >= acc["end"], appended).otherwise(acc["text"])
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    return F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        mask_span,
        append_remaining_text,
    )


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per match with its ``finder``, ``start``, ``end``, text (``found``) and context (``before``).

    Spark's regex extraction returns no offsets, so they are derived from a running sum of match and gap lengths.
    """
    hint_columns = {
        detector.hint: f"hint{index}" for index, detector in enumerate(DETECTORS)
    }

    def extract_matches(detector_index: int) -> Column:
        pattern = DETECTORS[detector_index].pattern
        gaps = F.split("text", pattern)
        matches = F.regexp_extract_all("text", F.lit(pattern), 0)

        def build_match_struct(pair: Column, match_index: Column) -> Column:
            return F.struct(
                F.lit(detector_index).alias("finder"),
                match_index.alias("place"),
                F.length(pair["gap"]).alias("skipped"),
                F.right(pair["gap"], F.lit(_CONTEXT_CHARS)).alias("before"),
                pair["found"].alias("found"),
            )

        match_structs = F.transform(
            F.arrays_zip(gaps.alias("gap"), matches.alias("found")), build_match_struct
        )
        return F.when(
            F.col(hint_columns[DETECTORS[detector_index].hint])
            & F.col("text").rlike(pattern),
            match_structs,
        )

    texts_with_hints = texts.withColumns(
        {name: F.col("text").rlike(hint) for hint, name in hint_columns.items()}
    )
    all_matches = F.flatten(
        F.array_compact(F.array(*map(extract_matches, range(len(DETECTORS)))))
    )
    offset_window = Window.partitionBy("row_id", "finder").orderBy("place")
    return (
        texts_with_hints.select("row_id", F.inline(all_matches))
        .filter("found IS NOT NULL")
        .withColumn(
            "end",
            F.sum(F.col("skipped") + F.length("found")).over(offset_window).cast("int"),
        )
        .withColumn("start", F.col("end") - F.length("found"))
    )


def _apply_labeling_functions(candidates: DataFrame) -> DataFrame:
    def select_by_detector(values: list[Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("finder") == index, value)
                for index, value in enumerate(values)
            )
        )

    span_text = F.col("found")
    left_context = F.col("before")
    is_valid = F.col("checked")
    validation_result = select_by_detector(
        [pii_rules.passes_check(detector, span_text) for detector in DETECTORS]
    )
    return candidates.withColumn("checked", validation_result).select(
        "row_id",
        "start",
        "end",
        "finder",
        (_detector_attribute("base") & F.coalesce(is_valid, F.lit(True))).alias("base"),
        select_by_detector(
            [
                pii_rules.votes(detector, span_text, left_context, is_valid)
                for detector in DETECTORS
            ]
        ).alias("votes"),
        pii_rules.traits(span_text, left_context).alias("traits"),
    )


def _fit_span_classifier(candidates: DataFrame) -> tuple[dict[str, float], Column]:
    """Train the classifier and return the labeling function reliabilities and a span probability expression."""
    extra_features = F.concat(
        "traits",
        F.array(
            *((F.col("finder") == index).cast("int") for index in range(len(DETECTORS)))
        ),
    )
    pattern_counts = sorted(
        candidates.groupBy("votes", extra_features).count().collect()
    )
    if not pattern_counts:
        return dict(PRIOR_RELIABILITY), F.lit(0.0)
    votes, features, counts = map(np.array, zip(*pattern_counts, strict=True))
    reliabilities = label_model.estimate_reliabilities(
        votes, counts, np.array([*PRIOR_RELIABILITY.values()])
    )
    weights = label_model.train_classifier(votes, features, counts, reliabilities)
    terms = F.zip_with(
        F.concat("votes", extra_features),
        F.lit(weights.tolist()),
        lambda value, weight: value * weight,
    )
    log_odds = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return dict(zip(PRIOR_RELIABILITY, reliabilities.tolist(), strict=True)), 1 / (
        1 + F.exp(-log_odds)
    )


def _collect_spans(accepted: DataFrame) -> DataFrame:
    """Aggregate spans into a sorted array per document, dropping non-base spans that overlap a base span."""
    doc_window = Window.partitionBy("row_id")
    max_base_end = F.max(F.when(F.col("base"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(F.when(F.col("base"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_base_end > F.col("start")) | (next_base_start < F.col("end")), F.lit(False)
    )
    span = F.struct(
        "start",
        "finder",
        "end",
        _detector_attribute("kind").alias("kind"),
        "base",
        "probability",
    )
    return (
        accepted.withColumn("overlaps", overlaps)
        .filter("base OR NOT overlaps")
        .groupBy("row_id")
        .agg(
            F.transform(
                F.sort_array(F.collect_list(span)), lambda x: x.dropFields("finder")
            ).alias("spans")
        )
    )


def _detector_attribute(field: str) -> Column:
    return F.lit([getattr(detector, field) for detector in DETECTORS])[F.col("finder")]
