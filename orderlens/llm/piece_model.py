"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# The values of the enums SentencePiece.Type and TrainerSpec.ModelType in the model's schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

_VARINT, _LENGTH_DELIMITED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | data[pos] << shift, pos + 1


class _Message:
    """A parsed protobuf message, with integer or bytes values keyed by field number."""

    def __init__(self, data: bytes) -> None:
        self.fields, pos = defaultdict(list), 0
        while pos < len(data):
            tag, pos = _read_varint(data, pos)
            if tag & 7 == _VARINT:
                value, pos = _read_varint(data, pos)
            else:
                has_length = tag & 7 == _LENGTH_DELIMITED
                size, pos = (
                    _read_varint(data, pos)
                    if has_length
                    else (_FIXED_WIDTHS[tag & 7], pos)
                )
                (value,), pos = struct.unpack_from(f"{size}s", data, pos), pos + size
            self.fields[tag >> 3].append(value)

    def get(self, field_number: int, default: int | bytes) -> int | bytes:
        return self.fields.get(field_number, [default])[-1]

    def nested(self, field_number: int) -> "_Message":
        return _Message(b"".join(self.fields[field_number]))


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` if it is corrupt or unsupported."""
        try:
            root = _Message(serialized)
            trainer = root.nested(2)
            normalizer = root.nested(3)
            pieces = tuple(
                Piece(
                    p.get(1, b"").decode(),
                    *struct.unpack("<f", p.get(2, bytes(4))),
                    p.get(3, 1),
                )
                for p in map(_Message, root.fields[1])
            )
        except (LookupError, TypeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        kinds = {piece.kind for piece in pieces}
        unsupported_features = {
            "no piece for unknown text": UNKNOWN not in kinds,
            "user-defined or unused pieces": not kinds
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "a word or character algorithm": trainer.get(3, UNIGRAM)
            not in (UNIGRAM, BPE),
            "the space marker after words": trainer.get(24, 0),
            "unmarked spaces": not normalizer.get(5, 1),
            "denormalisation rules": root.nested(5).get(2, b""),
        }
        if found := [
            name for name, is_present in unsupported_features.items() if is_present
        ]:
            raise ValueError(f"cannot rebuild a model with {', '.join(found)}")
        return cls(
            pieces,
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, 0)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, 1)),
            squeezes_spaces=bool(normalizer.get(4, 1)),
        )

    def cleaning_rules(self) -> list[normalizers.Normalizer]:
        """Return the normalisers applied before spaces are escaped; empty for a lossless model."""
        rules = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            rules.append(normalizers.Replace(Regex(" {2,}"), " "))
            rules.append(normalizers.Replace(Regex(r"\A | \z"), ""))
        return rules

    def _unigram(self, unk_id: int) -> Tokenizer:
        scores = [(piece.text, piece.score) for piece in self.pieces]
        tokenizer = Tokenizer(models.Unigram(scores, unk_id, self.byte_fallback))
        # Split literal control and byte piece names, or the library would match them as tokens.
        names = "|".join(
            re.escape(piece.text) for piece in self.pieces if piece.kind != NORMAL
        )
        split_pattern = Regex(f"(?={names}).")
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            split_pattern, "merged_with_previous"
        )
        return tokenizer

    def _bpe(self, unk_id: int) -> Tokenizer:
        """Build a BPE tokenizer, ranking merges by the score of the merged piece.

        SentencePiece breaks ties by merging from the left, so longer left parts come first.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = sorted(
            (-score, -split_pos, text[:split_pos], text[split_pos:])
            for text, score in scores.items()
            for split_pos in range(1, len(text))
            if text[:split_pos] in scores and text[split_pos:] in scores
        )
        model = models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in merges],
            unk_token=self.pieces[unk_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )
        return Tokenizer(model)

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalised and has its spaces escaped."""
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        return self._unigram(unk_id) if self.algorithm == UNIGRAM else self._bpe(unk_id)

    def tokenizer(self) -> Tokenizer:
        """Build the full tokenizer, which can be saved for use outside Spark."""
        escape_steps = [normalizers.Replace(" ", SPACE_MARKER)]
        decoding = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        if self.adds_prefix:
            escape_steps.append(normalizers.Prepend(SPACE_MARKER))
            decoding.append(decoders.Strip(" ", left=1))
        tokenizer = self.segmenter()
        tokenizer.normalizer = normalizers.Sequence(
            self.cleaning_rules() + escape_steps
        )
        tokenizer.decoder = decoders.Sequence(decoding)
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(piece.text[len("<0x") : -len(">")])
            special = {CONTROL: "", UNKNOWN: self.unknown_surface}
            return special.get(
                piece.kind, piece.text.replace(SPACE_MARKER, " ")
            ).encode()

        return [decode_piece(piece) for piece in self.pieces]
