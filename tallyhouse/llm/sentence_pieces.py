"""Distributed SentencePiece encoding and decoding. Encoding uses a max-plus parallel scan.

Large documents are split into chunks at fixed offsets, even mid-word, and distributed across the cluster:

1. Each chunk yields a transfer matrix between the states at its two boundaries; see ``piece_lattice``.
2. Matrices are multiplied in a tree reduction with bounded fan-in. A down-sweep resolves every boundary state.
3. Each chunk is backtraced independently between its two boundary states.

A single-chunk document has only the start and end states, so it is encoded in its input partition without a shuffle.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
)
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.documents import (
    columns_except,
    document_key,
    expand_struct,
    pack_columns,
    whole_text,
)
from tallyhouse.llm.piece_lattice import (
    NO_PIECE,
    Lattice,
    Matrix,
    PieceModel,
    find_boundary_states,
    product,
)
from tallyhouse.llm.workers import make_arrow_udf
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, materialize_result

# A path is an entry state and an exit state, flattened into four offsets.
_MATRIX_SCHEMA = "array<struct<path: array<int>, score: double>>"


def _serialize_matrix(matrix: Matrix) -> list[tuple]:
    return [
        ([*entry_state, *exit_state], score)
        for (entry_state, exit_state), score in matrix.items()
    ]


def _deserialize_states(path: np.ndarray) -> tuple:
    return tuple(path[:2].tolist()), tuple(path[2:].tolist())


def _deserialize_matrices(matrices: np.ndarray) -> list[Matrix]:
    return [
        {_deserialize_states(cell["path"]): cell["score"] for cell in cells}
        for cells in matrices
    ]


def _resolve_group_paths(group: dict) -> list[list[int]]:
    states = find_boundary_states(
        _deserialize_matrices(group["matrices"]), *_deserialize_states(group["path"])
    )
    return [[*entry_state, *exit_state] for entry_state, exit_state in pairwise(states)]


def _collect_ordered(col_name: str) -> Column:
    return sort_array(collect_list(struct("position", col_name)))[col_name]


def _scan(segments_df: DataFrame, max_segments: int, fan_in: int) -> DataFrame:
    """Resolve each segment's ``path`` from the ``matrix`` column, given at most ``max_segments`` per document."""
    spark = segments_df.sparkSession
    group_key = floor(col("position") / fan_in).alias("group")
    groups_df = segments_df.groupBy("document", group_key).agg(
        _collect_ordered("matrix").alias("matrices")
    )
    if max_segments <= fan_in:
        groups_df = groups_df.withColumn("path", lit([*NO_PIECE, *NO_PIECE]))
    else:
        multiply_udf = make_arrow_udf(
            spark,
            _MATRIX_SCHEMA,
            lambda: lambda matrices: _serialize_matrix(
                reduce(product, _deserialize_matrices(matrices))
            ),
        )
        groups_df = materialize(groups_df)
        parents_df = groups_df.select(
            "document",
            col("group").alias("position"),
            multiply_udf("matrices").alias("matrix"),
        )
        parent_paths_df = _scan(
            parents_df, -(-max_segments // fan_in), fan_in
        ).withColumnRenamed("position", "group")
        groups_df = groups_df.join(parent_paths_df, ["document", "group"])
    paths = make_arrow_udf(spark, "array<array<int>>", lambda: _resolve_group_paths)(
        struct("matrices", "path")
    )
    child_paths_df = groups_df.select(
        "document", "group", posexplode(paths).alias("offset", "path")
    )
    return child_paths_df.select(
        "document", (col("group") * fan_in + col("offset")).alias("position"), "path"
    )


class SentencePieceTokenizer:
    """A SentencePiece tokenizer loaded from any Spark-readable file system. See ``PieceModel`` for the model types."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._model = PieceModel(files.read_bytes(spark, path))
        self._shared = spark.sparkContext.broadcast(self._model)

    def _with_processor(
        self, return_type: str, func: Callable
    ) -> Callable[[Column], Column]:
        broadcast_model = self._shared

        def init_worker() -> Callable:
            processor = SentencePieceProcessor(model_proto=broadcast_model.value.proto)
            return lambda value: func(processor, value)

        return make_arrow_udf(self._spark, return_type, init_worker)

    def _with_lattice(
        self, return_type: str, func: Callable
    ) -> Callable[[Column], Column]:
        broadcast_model = self._shared

        def init_worker() -> Callable:
            lattice = Lattice(broadcast_model.value)
            return lambda chunk: func(lattice, **chunk)

        return make_arrow_udf(self._spark, return_type, init_worker)

    def _chunks(self, texts_df: DataFrame, chunk_chars: int) -> DataFrame:
        """Normalize each text and split it into chunks, extended on both sides by the maximum piece length."""
        overlap = self._model.longest

        def split_text(
            processor: SentencePieceProcessor, raw_text: str
        ) -> list[tuple[str, int, int]]:
            text = processor.normalize(raw_text)
            spans = (
                (max(offset - overlap, 0), offset, min(offset + chunk_chars, len(text)))
                for offset in range(0, len(text) or 1, chunk_chars)
            )
            return [
                (
                    text[context_start : end + overlap],
                    start - context_start,
                    end - context_start,
                )
                for context_start, start, end in spans
            ]

        chunks = self._with_processor(
            "array<struct<text: string, start: int, end: int>>", split_text
        )("text")
        return texts_df.select(
            "document", posexplode(chunks).alias("position", "chunk")
        )

    def _traced_chunks(
        self, texts_df: DataFrame, chunk_chars: int, fan_in: int
    ) -> DataFrame:
        chunks_df = materialize(
            self._chunks(texts_df, chunk_chars).dropDuplicates(["document", "position"])
        )
        transfer_udf = self._with_lattice(
            _MATRIX_SCHEMA,
            lambda lattice, **chunk: _serialize_matrix(lattice.transfer(**chunk)),
        )
        max_chunks = (chunks_df.agg(F.max("position")).first()[0] or 0) + 1
        paths_df = materialize(
            _scan(
                chunks_df.withColumn("matrix", transfer_udf("chunk")),
                max_chunks,
                fan_in,
            )
        )

        def backtrace_chunk(
            lattice: Lattice, text: str, start: int, end: int, path: np.ndarray
        ) -> np.ndarray:
            return lattice.backtrace(text, start, end, *_deserialize_states(path))

        token_ids = self._with_lattice("array<int>", backtrace_chunk)(
            struct("chunk.*", "path")
        )
        resolved_df = chunks_df.join(
            paths_df.hint("shuffle_hash"), ["document", "position"]
        )
        return resolved_df.select("document", "position", token_ids.alias("ids"))

    def _assembled(self, chunk_tokens_df: DataFrame) -> DataFrame:
        doc_tokens_df = (
            chunk_tokens_df.repartition("document")
            .groupBy("document")
            .agg(flatten(_collect_ordered("ids")).alias("ids"))
        )
        if (unknown_id := self._model.unknown_id) is None:
            return doc_tokens_df

        # Without byte fallback, consecutive unknown characters collapse into one token, even across chunk boundaries.
        def should_keep(token_id: Column, index: Column) -> Column:
            return (token_id != unknown_id) | ~get("all_ids", index - 1).eqNullSafe(
                unknown_id
            )

        doc_tokens_df = doc_tokens_df.select(
            "document", explode(array("ids")).alias("all_ids")
        )
        return doc_tokens_df.select(
            "document", F.filter("all_ids", should_keep).alias("ids")
        )

    def _decoded(self, ids_col: str) -> Column:
        def decode_ids(
            processor: SentencePieceProcessor, token_ids: np.ndarray | None
        ) -> str | None:
            is_valid = (
                token_ids is not None
                and ((token_ids >= 0) & (token_ids < len(processor))).all()
            )
            return (
                processor.decode(token_ids.astype(np.int32).tolist())
                if is_valid
                else None
            )

        return self._with_processor("string", decode_ids)(ids_col)

    def encode(
        self,
        docs: DataFrame,
        chunk_chars: int = 2**14,
        fan_in: int = 64,
        verify: bool = False,
    ) -> DataFrame:
        """Add ``token_ids`` for each document's full text, without BOS or EOS tokens.

        For BPE models, the IDs match the SentencePiece library for any ``chunk_chars``. For unigram models, they are
        an optimal segmentation, which matches the library unless two segmentations tie within its rounding error.
        With ``verify``, the IDs are decoded and ``round_trip`` indicates whether the result equals the original text.

        Null or empty text yields no tokens. Duplicate rows and rows with null document IDs are preserved. Input
        columns with the same names as the output columns are replaced.
        """
        if chunk_chars < self._model.longest or fan_in < 2:
            raise ValueError(
                "a chunk must hold the longest piece, and the fan-in must be at least 2"
            )
        output_cols = ["token_ids", "round_trip"] if verify else ["token_ids"]
        text = whole_text("row.text")
        packed_df = docs.select(
            pack_columns(docs, output_cols), document_key().alias("document")
        )
        is_large = (octet_length(text) > chunk_chars) & (length(text) > chunk_chars)

        def encode_text(
            processor: SentencePieceProcessor, raw_text: str
        ) -> tuple[np.ndarray, bool]:
            token_ids = processor.encode(raw_text)
            return (
                np.array(token_ids, np.int32),
                verify and processor.decode(token_ids) == raw_text,
            )

        encode_udf = self._with_processor(
            "token_ids array<int>, round_trip boolean", encode_text
        )
        small_df = packed_df.filter(~is_large).select(
            "row", expand_struct(encode_udf(text))
        )

        texts_df = packed_df.filter(is_large).select("document", text.alias("text"))
        chunk_tokens_df = materialize_result(
            self._spark, lambda: self._traced_chunks(texts_df, chunk_chars, fan_in)
        )
        large_df = packed_df.filter(is_large).join(
            self._assembled(chunk_tokens_df).hint("merge"), "document", "left"
        )
        large_df = large_df.select(
            "row", "ids", self._decoded("ids") == text if verify else lit(False)
        )
        return small_df.union(large_df).select("row.*", *output_cols)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column with that name.

        The result is null if the array is null, or contains a null or an out-of-vocabulary ID.
        """
        return df.select(
            *columns_except(df, ["decoded"]),
            self._decoded("token_ids").alias("decoded"),
        )
