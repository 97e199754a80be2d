"""Load a SentencePiece vocabulary and split texts at boundaries that no piece can span."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spokeline.llm.arrays import sizes_to_offsets
from spokeline.llm.text import TextBatch, binary_array

# SentencePiece represents a space with this character.
SPACE_MARKER = "▁"

# Batches are split into slices of this size. Larger slices have more repeated words to deduplicate.
TOKENIZER_SLICE_BYTES = 2 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A model's text pieces, with space markers replaced by spaces, and its 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    size: int
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a model, which must have byte fallback and no normalization beyond a leading space."""
        # Import lazily so that operators that do not tokenize work without this dependency.
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        sample_text = "A  ﬁ\t "
        if model.normalize(sample_text) != f" {sample_text}".replace(" ", SPACE_MARKER):
            raise ValueError(f"{path} normalises its input, which is not supported")
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(i).replace(SPACE_MARKER, " "): i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        }
        if not ids.keys() >= set("".join(ids)):
            raise ValueError(
                f"{path} has pieces with characters that are no pieces themselves"
            )
        scores = {piece: model.get_score(i) for piece, i in ids.items()}
        return cls(ids, scores, byte_ids, len(model), _mergeable_byte_pairs(ids))

    def units(self, values: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prepend a space to each non-empty text and split it at boundaries no piece can span.

        Returns the units, which can be tokenized independently, and each text's bounds within them.
        """
        raw_texts = TextBatch(values)
        non_empty = np.diff(raw_texts.offsets) > 0
        data = np.insert(raw_texts.data, raw_texts.offsets[:-1][non_empty], ord(" "))
        texts = TextBatch(
            binary_array(data, raw_texts.offsets + sizes_to_offsets(non_empty))
        )
        byte_pairs = texts.data.astype(np.uint16)
        byte_pairs[1:] |= byte_pairs[:-1] << 8
        return texts.cut(~self.joinable[byte_pairs])


def _mergeable_byte_pairs(pieces: dict[str, int]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can occur within a piece or a UTF-8 character."""
    mergeable = np.zeros((256, 256), bool)
    mergeable[:, 0x80:0xC0] = True
    for first, second in {
        pair for raw in map(str.encode, pieces) for pair in zip(raw, raw[1:])
    }:
        mergeable[first, second] = True
    return mergeable.ravel()
