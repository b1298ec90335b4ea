"""Jobs that run each operator on the ``documents``, ``labels`` and ``benchmark`` tables of a data directory.

The jobs return compact reports with hashes instead of full text, so runs are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, sha2

from emptychair.llm.corpus import in_fold
from emptychair.llm.credentials import STRONG_PATTERNS, find_credentials
from emptychair.llm.decontamination import flag_contaminated
from emptychair.llm.jaccard_join import jaccard_classes
from emptychair.llm.language_model import score_with_ngrams
from emptychair.llm.line_dedup import drop_frequent_lines
from emptychair.llm.mixing import temperature_mix
from emptychair.llm.quality_classifier import score_quality, train_quality_model
from emptychair.llm.quality_rules import apply_rules, learn_rules
from emptychair.llm.suffix_dedup import remove_repeated_spans
from emptychair.llm.token_store import TokenStore, write_tokens
from emptychair.sources.tables import read_table, repartition_if_few_splits
from emptychair.workspace import output_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents")


def is_label_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for testing."""
    return in_fold(5, 0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the ``labels`` table."""
    return read_table(spark, data_dir, "labels").filter(~is_label_held_out())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by a Jaccard similarity of at least 0.75 on five-word shingles.

    ``n_links`` is each document's number of direct matches.
    """
    return jaccard_classes(read_documents(spark, data_dir), count_links=True)


def boilerplate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and report what remains of each document."""
    cleaned = drop_frequent_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong credential matches, and list them with their linked weak matches."""

    def format_spans(parts_expr: str) -> Column:
        return expr(
            f"array_join(transform({parts_expr}, part -> concat_ws(':', part.kind, part.start, part.end)), ',')"
        )

    count_template = (
        "bigint(size(filter(parts, part -> part.kind = '{0.name}'))) AS n_{0.name}"
    )
    return find_credentials(read_documents(spark, data_dir)).select(
        "doc_id",
        *[expr(count_template.format(pattern)) for pattern in STRONG_PATTERNS],
        sha2(format_spans("filter(parts, part -> NOT part.weak)"), 256).alias(
            "base_sha256"
        ),
        format_spans("parts").alias("spans"),
        expr(
            "bigint(size(filter(parts, part -> size(part.linked_to) > 0))) AS n_linked"
        ),
    )


def token_checksums(token_store: TokenStore) -> DataFrame:
    """Read a token store and return each document's stream offset, token count and CRC-32 of its token ids."""
    return token_store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, and return checksums of the written data."""
    output_path = output_folder(spark, "token_export", output_dir)
    write_tokens(read_documents(spark, data_dir), output_path)
    return token_checksums(TokenStore.open(spark, output_path))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample as many tokens as the corpus contains, targeting a source entropy 75% of the way to uniform."""
    return temperature_mix(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels, and score every document."""
    docs = repartition_if_few_splits(read_documents(spark, data_dir), "doc_id")
    scores = score_quality(
        docs, train_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", is_label_held_out().alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six of seven document folds, and score every document."""
    return score_with_ngrams(read_documents(spark, data_dir), in_fold(7, 2))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the extent of the overlap."""
    flagged = flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id",
        "contaminated",
        "n_items",
        "array_join(leaks.item_id, ',') AS items",
        "coalesce(array_max(leaks.subsequence), 0D) AS subsequence",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the fixed quality thresholds and rules learned from 80% of the labels."""
    docs = repartition_if_few_splits(read_documents(spark, data_dir), "doc_id")
    return apply_rules(docs, learn_rules(docs, read_training_labels(spark, data_dir)))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 50 bytes that occur in an earlier document, and report what remains."""
    return remove_repeated_spans(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
