"""SentencePiece encoding and decoding, with the ``tokenizers`` library as the backend."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from orderlens.llm.columns import with_struct_fields
from orderlens.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel

# A converted model must encode these texts exactly as SentencePiece does before it is used.
PARITY_PROBES = (
    "",
    " ",
    "Plain words, and 12345 digits.",
    "  leading, trailing and" + " " * 37 + "inner spaces  ",
    "tabs\tand\r\nline breaks\n",
    "Größe, élève, ﬁne ① 東京 🙂",
    "<s> </s> <unk> <0x41>",
)

# Appending this protobuf message to a model disables its normaliser: no character map, dummy
# prefix or whitespace collapsing.
_WITHOUT_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")

_BYTES_AT_ONCE = 2**23
_FRAGMENTS_AT_ONCE = 2**15
_FRAGMENTS_PER_SEQUENCE = 256

_IDS = pa.list_(pa.int32())
_ENCODING = pa.struct(
    {
        "token_ids": _IDS,
        "n_tokens": pa.int64(),
        "parity": pa.bool_(),
        "round_trip": pa.bool_(),
    }
)

# SentencePiece decodes each invalid UTF-8 byte to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)


def _separable_bytes(model: PieceModel) -> np.ndarray:
    """Return a mask of the byte pairs that are safe to split because no piece contains them."""
    # Without byte fallback, adjacent unknown characters share a token, so no split is safe.
    separable = np.full((256, 256), model.byte_fallback)
    separable[:, 0x80:0xC0] = False
    texts = [piece.text.encode() for piece in model.pieces]
    for first, second in {pair for text in texts for pair in zip(text, text[1:])}:
        separable[first, second] = False
    return separable


class PieceCodec:
    """Encodes and decodes Arrow batches with one SentencePiece model.

    A batch is split at boundaries that no piece can span, giving roughly word-sized fragments. The
    fragments are deduplicated, encoded on ``threads`` threads, and each checked against the
    reference SentencePiece implementation. When two unigram segmentations tie exactly,
    SentencePiece's choice on the full text depends on rounding and may differ.
    """

    def __init__(self, serialized: bytes, threads: int = 2) -> None:
        model = PieceModel.parse(serialized)
        self._threads = threads
        self._rules = model.cleaning_rules()
        self._prefix = SPACE_MARKER * model.adds_prefix
        self._strips_space = model.adds_prefix or model.squeezes_spaces
        self._separable = _separable_bytes(model)
        self._segmenter = model.segmenter()
        self._witness = SentencePieceProcessor(
            model_proto=serialized + _WITHOUT_NORMALISER
        )
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._is_marked = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )

        expected = SentencePieceProcessor(model_proto=serialized).encode(
            list(PARITY_PROBES)
        )
        if (
            self.encode(pa.array(PARITY_PROBES)).field("token_ids").to_pylist()
            != expected
        ):
            raise ValueError("the rebuilt model does not encode as SentencePiece does")

    @classmethod
    def load(cls, spark: SparkSession, path: str, threads: int = 2) -> "PieceCodec":
        """Load a model file from any filesystem that Spark can read."""
        return cls(
            bytes(spark.read.format("binaryFile").load(path).first()["content"]),
            threads,
        )

    def _normalise(self, text: str) -> bytes:
        for rule in self._rules:
            text = rule.normalize_str(text)
        return (
            (self._prefix + text.replace(" ", SPACE_MARKER)).encode() if text else b""
        )

    def _fragments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a flat array of the fragments of all texts, and each text's offsets into it."""
        normalised = [self._normalise(text.as_py()) for text in texts]
        text_offsets = _offsets([len(text) for text in normalised])
        data = np.frombuffer(b"".join(normalised), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        fragments = pa.StringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        return fragments.dictionary_encode(), np.searchsorted(bounds, text_offsets)

    def _encode_fragments(self, fragments: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each fragment's token ids and a mask of mismatches with SentencePiece."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        id_batches = [pa.array([], _IDS)]
        mismatches = np.zeros(len(fragments), bool)
        for offset in range(0, len(fragments), _FRAGMENTS_AT_ONCE):
            batch = fragments[offset : offset + _FRAGMENTS_AT_ONCE].to_pylist()
            step = _FRAGMENTS_PER_SEQUENCE
            sequences = [
                batch[start : start + step] for start in range(0, len(batch), step)
            ]
            encodings = self._segmenter.encode_batch(sequences, is_pretokenized=True)
            ids = pa.ListArray.from_arrays(
                _offsets(
                    np.concatenate([np.bincount(enc.word_ids) for enc in encodings])
                ),
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), np.int32
                ),
            )
            expected = self._witness.encode(batch, num_threads=1)
            if ids != pa.array(expected, _IDS):
                pairs = zip(ids.to_pylist(), expected)
                mismatches[offset : offset + len(batch)] = [
                    actual != ref for actual, ref in pairs
                ]
            id_batches.append(ids)
        return pa.concat_arrays(id_batches), mismatches

    def _encode_slice(self, texts: pa.Array) -> pa.StructArray:
        fragments, bounds = self._fragments(texts)
        distinct_ids, mismatches = self._encode_fragments(fragments.dictionary)
        ids_by_fragment = distinct_ids.take(fragments.indices)
        ids = pa.ListArray.from_arrays(
            ids_by_fragment.offsets.take(bounds), ids_by_fragment.values
        )
        parity = (
            np.diff(_offsets(mismatches[fragments.indices.to_numpy()])[bounds]) == 0
        )
        round_trip = pc.equal(self.decode(ids), texts)
        columns = [
            ids,
            ids.value_lengths().cast(pa.int64()),
            pa.array(parity),
            round_trip,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_ENCODING))

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Compute the columns that ``encode_documents`` adds, in slices to bound memory use."""
        texts = texts.cast(pa.string()).fill_null("")
        slice_ids = _offsets(pc.binary_length(texts).to_numpy())[:-1] // _BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [self._encode_slice(texts[a:b]) for a, b in zip(edges, edges[1:])]
        )

    def _decode_one(self, ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        ids = ids.to_numpy()
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self._surfaces):
            return None
        ids = ids[~self._is_control[ids]]
        if not len(ids):
            return ""
        surfaces = pa.ListArray.from_arrays([0, len(ids)], self._surfaces.take(ids))
        data = pc.binary_join(surfaces, b"")[0].as_py()
        if self._strips_space and self._is_marked[ids[0]]:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array([self._decode_one(row.values) for row in ids], pa.string())


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens``, ``parity`` and ``round_trip``.

    ``parity`` is true if SentencePiece produces the same ids for every fragment of the text.
    ``round_trip`` is true if the ids decode to exactly the input; it is false when normalisation
    changes the text, and for a literal U+2581, which decodes to a space. No control tokens are
    added, and control token names in the input are treated as ordinary text.

    Null is treated as empty text and has no tokens. Rows are encoded independently, so duplicates
    are preserved and empty input gives empty output. Existing columns with these names are
    replaced.
    """

    @arrow_udf(from_arrow_type(_ENCODING))
    def encode(texts: pa.Array) -> pa.Array:
        encoded = codec.encode(texts)
        # Arrow would otherwise retain about 100 MB of freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return encoded

    return with_struct_fields(docs, encode(col("text")))


def decode_documents(df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD. The result is null if the
    list is null or contains a null or an out-of-vocabulary id.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return with_struct_fields(df, struct(decode(col("token_ids")).alias("text")))
