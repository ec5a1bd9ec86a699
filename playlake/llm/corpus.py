"""Access to a corpus, the directory of Parquet tables used by the operators in this package."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a single file or a directory.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
    ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
    ``conversations`` (conv_id, turn, role, text).
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def quality_labels(self) -> DataFrame:
        """Return the training labels for a quality model. Fold 0 of 5 is held out for testing."""
        return (
            self.read("labels")
            .filter(~in_fold(0, of=5))
            .selectExpr("doc_id", "quality AS label")
        )


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
