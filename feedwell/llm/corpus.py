"""Read the ``documents``, ``labels`` and ``benchmark`` Parquet tables from a corpus folder."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from feedwell.llm.bpe import Vocabulary
from feedwell.llm.learning import join_labels

VOCABULARY_FILE = "byte_bpe_50k.json"


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,257-token vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@dataclass(frozen=True)
class CorpusFolder:
    """Read-only access to the corpus tables."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    def benchmark(self) -> DataFrame:
        """Read the ``item_id`` and ``text`` of the benchmark items used for model evaluation."""
        return self._table("benchmark")

    def examples(self, label: str, condition: Column) -> DataFrame:
        """Return ``text`` and ``label`` of documents whose ``labels`` row meets ``condition``."""
        return join_labels(
            self.documents(), self._table("labels").where(condition), label
        )
