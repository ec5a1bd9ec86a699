"""Predefined queries over a corpus directory. Each applies one operator to a full table and summarizes the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.boilerplate import remove_boilerplate
from playlake.llm.chat import format_conversations, extract_loss_texts, parse_turns
from playlake.llm.corpus import Corpus, in_fold
from playlake.llm.decontamination import find_contamination
from playlake.llm.frames import keep
from playlake.llm.jaccard import find_near_duplicate_groups
from playlake.llm.mixing import Mix, cyclic_weights
from playlake.llm.pii import detect_pii
from playlake.llm.pitman_yor import fit_language_model
from playlake.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from playlake.llm.reply_trees import turns_to_messages
from playlake.llm.search import quantize, top_inner_products
from playlake.llm.warc import read_archives, write_archives
from playlake.sources.scratch import create_workspace


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every 50th embedding, quantized to steps of 1/256."""
    embeddings_df = Corpus(spark, data_dir).read("embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (three-word shingles, Jaccard similarity >= 0.9)."""
    groups_df = find_near_duplicate_groups(
        Corpus(spark, data_dir).read("documents"), width=3, threshold=0.9
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")


def conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text selected by its loss mask."""
    parsed_df = format_conversations(turns_to_messages(turns_df)).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        _count(F.col("turns")).alias("n_turns"),
        _digest(serialized_turns, "").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a language model trained on six of seven folds."""
    docs_df = (
        Corpus(spark, data_dir)
        .read("documents")
        .select("doc_id", "text", in_fold(2, of=7).alias("held_out"))
    )
    model = fit_language_model(docs_df.filter("NOT held_out"))
    train_tokens = (
        F.lit(model.smoothing.train_tokens).cast("long").alias("train_tokens")
    )
    return model.score(docs_df).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_base_spans(kind: str) -> Column:
        return _count(F.filter(base_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return detect_pii(Corpus(spark, data_dir).read("documents")).documents.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        _digest(format_spans(base_spans), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(
        corpus.read("documents"), corpus.read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each record's type and resolved payload metadata."""
    archive_dir = create_workspace(spark)
    write_archives(Corpus(spark, data_dir).read("pages"), archive_dir)
    payload_bytes = F.length("payload").cast("long")
    records_df = keep(
        read_archives(spark, archive_dir)
        .withColumn("payload_bytes", payload_bytes)
        .drop("payload")
    )
    responses_df = records_df.filter("record_type = 'response'")
    payloads_df = responses_df.selectExpr(
        "original_id", "payload_bytes", "page_id AS original_page"
    )
    return (
        records_df.drop("payload_bytes")
        .join(payloads_df, "original_id", "left")
        .withColumn(
            "refers_to", F.expr("if(record_type = 'revisit', original_page, NULL)")
        )
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of a source's documents and in at least five of them."""
    cleaned_df = remove_boilerplate(Corpus(spark, data_dir).read("documents"))
    return cleaned_df.select("doc_id", "source", "text", "n_dropped")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. Training excludes the labels of the ``held_out`` 20%."""
    corpus = Corpus(spark, data_dir)
    docs_df = corpus.read("documents")
    score = fit_quality_model(docs_df, corpus.quality_labels()).score("text")
    scored_df = docs_df.select(
        "doc_id", in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix with source weights 5, 2, 1."""
    usage_df = Mix(
        Corpus(spark, data_dir).read("documents"), cyclic_weights(5, 2, 1)
    ).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _digest(texts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(texts, separator), 256)
