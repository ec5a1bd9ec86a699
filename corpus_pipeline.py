"""Five-stage pipeline that builds a training data mix from a corpus directory.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input schema, including any extra
columns. Every stage processes texts without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.boilerplate import remove_boilerplate
from playlake.llm.corpus import Corpus
from playlake.llm.decontamination import drop_contaminated
from playlake.llm.frames import keep
from playlake.llm.jaccard import drop_near_duplicates
from playlake.llm.mixing import Mix, cyclic_weights
from playlake.llm.quality import QUALITY_THRESHOLD, fit_quality_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the corpus's labelled examples.

    Null and blank texts are dropped, the threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    corpus = Corpus(spark, sf_dir)
    model = fit_quality_model(corpus.read("documents"), corpus.quality_labels())
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. All rows are kept; null texts stay null.

    Duplicates are counted once, since the next stage deduplicates them. Null sources are treated as one source.
    """
    return _recompute_char_counts(
        remove_boilerplate(docs, count_copies_once=True, count_as=None)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Identical rows are deduplicated, null ids sort last, and texts without words never match another document.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each row is checked on its own text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, Corpus(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to the cyclic weights 5, 2, 1 and assign documents to shards.

    Texts without words are dropped, null sources sort last, and duplicate rows count as separate documents.
    Adds the columns produced by ``Mix.documents``.
    """
    return _recompute_char_counts(Mix(docs, cyclic_weights(5, 2, 1)).documents())


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output in the shared directory."""
    docs = Corpus(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
