"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve the input schema, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.llm import mixing, packing, quality, repeats, simhash, tokens
from tallyhouse.llm.tables import read_corpus_table, repartition_texts
from tallyhouse.sources.storage import OutputDirectory

SEQUENCE_TOKENS = 2048


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the classifier trained on ``labels``.

    Null and empty texts fail the base rules, and duplicate rows get the same result. Without usable
    labels, only the base rules apply.
    """
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(repartition_texts(docs), model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id in each group.

    Texts without words form a single group.
    """
    return simhash.drop_near_duplicates(
        repartition_texts(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or 50 words, including in duplicate rows.

    Documents left empty by the removal are dropped. Documents without repeats, including null and
    empty texts, pass through unchanged.
    """
    return repeats.strip_repeats(repartition_texts(docs), min_length=400, min_words=50)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, balanced across sources, languages and topics.

    A null source, language or topic is its own category. Rows with the same id get the same random
    draw.
    """
    text = F.col("text")
    margins = mixing.build_corpus_margins(mixing.minhash_topic(text))
    return mixing.sample_mixture(
        docs, margins, mixing.word_count(text), token_share=0.5
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece an offset in a 2,048-token sequence.

    Null text is treated as empty. Use ``packing.assemble_sequences`` to concatenate the pieces.
    """
    pieces = tokens.tokenize_documents(
        repartition_texts(docs), tokens.get_default_tokenizer_path(), SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_best_fit(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each result under its stage name for the next to read."""
    output = OutputDirectory(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.replace(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"pipeline": run})
