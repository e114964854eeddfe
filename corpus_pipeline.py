"""From raw documents to packed training sequences, in five stored steps.

Each stage gets the documents that the one before it left, stored as Parquet,
and returns them with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import exact_dedup, near_dedup, packing, pii, quality
from dimforge.llm.common import documents, importable, staging
from dimforge.llm.tokens import read_tokenizer, tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that fail no rule of the current quality policy."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    measured = quality.ledger(rows, id_col="row")
    return measured.filter(quality.passes(quality.CURRENT_POLICY)).select("doc_id.*")


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """The rows with a number each in column ``row``, made of their file's number and their place in it.

    The numbers sort as the text ``path:place`` does: of equal documents, the first in that order stays.
    """
    placed = docs.withColumn(row, F.struct("_metadata.file_path", "_metadata.row_index"))
    files = sorted((r[0] for r in placed.select(F.col(row).file_path).distinct().collect()), key=lambda f: f"{f}:")
    digits = placed[row].row_index.cast("string")
    place = F.rpad(digits, 12, "0").cast("long") * 16 + F.length(digits)
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "number long, file string")
    return placed.join(F.broadcast(numbers), placed[row].file_path == numbers.file).select(
        *[placed[c] for c in docs.columns],
        (F.shiftleft(numbers.number, 44) + place).alias(row))


def _kept(docs: DataFrame, decide: Callable[..., DataFrame]) -> DataFrame:
    """The rows that a deduplication keeps.

    Ids of documents may repeat, so rows are told apart by their place in the stored
    files, which stays the same for each read.  Both deduplications pass these ids on
    many times, so they are numbers, not paths.  Documents that are not read from files
    are stored first.
    """
    row = next(name for n in range(len(docs.columns) + 1) if (name := f"stored_row{n}") not in docs.columns)
    try:
        placed = _numbered(docs, row)
    except AnalysisException:
        placed = _numbered(staging(docs.sparkSession, "documents").stage(docs, "rows"), row)
    kept = decide(placed, id_col=row).filter("kept").select(F.col("doc_id").alias(row))
    return placed.join(kept, row, "left_semi").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    return _kept(docs, exact_dedup.duplicate_groups)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    importable(spark)
    return _kept(docs, near_dedup.near_duplicate_classes)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with surrogates for personal data, and their new lengths."""
    replaced = pii.replace_entities(docs, pii.TRIAL_KEY)
    return replaced.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' pieces, each with its place in a training sequence."""
    importable(spark)
    return packing.pack_documents(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a source folder."""
    tables = staging(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.stage(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
