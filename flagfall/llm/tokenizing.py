"""Load a tokenizer file and broadcast it to the executors."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flagfall.llm.kernels.tokens import token_id_dtype, tokenizer_for
from flagfall.llm.tasks import release_memory


@dataclass(frozen=True)
class Encoder:
    """Encodes a text as token ids, without special tokens, and appends ``end_id``."""

    definition: Broadcast
    end_id: int
    dtype: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, end_id: int, folder: str | None = None
    ) -> "Encoder":
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The content is broadcast, so the executors don't need a copy of the file.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
        dtype = token_id_dtype(Tokenizer.from_str(definition).get_vocab_size())
        if not 0 <= end_id <= np.iinfo(dtype).max:
            raise ValueError(f"The end id {end_id} doesn't fit the ids of {file_name}.")
        return cls(spark.sparkContext.broadcast(definition), end_id, dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. A null text is treated as empty."""
        return tokenizer_for(self.definition.value).encode(texts, self.end_id)

    @staticmethod
    def unload() -> None:
        """Free this worker's tokenizer and its word cache. Call once a job has finished encoding."""
        tokenizer_for.cache_clear()
        release_memory()
