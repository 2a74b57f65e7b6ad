"""BPE vocabularies in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

# Vocabulary files encode each byte as a printable character: these map to themselves, the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {
    byte: 0x100 + rank
    for rank, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def bytes_to_token(raw: bytes) -> str:
    """Encode bytes as the printable token string used in vocabulary files."""
    return raw.decode("latin-1").translate(_BYTE_TO_UNICODE)


def token_to_bytes(token: str) -> bytes:
    """Decode a token string to bytes. This is the inverse of `bytes_to_token`."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


class Vocabulary:
    """A parsed tokenizer file. `source` holds the raw JSON, which is what is sent to the executors."""

    def __init__(self, source: str) -> None:
        self.source = source
        self.settings = json.loads(source)
        self.model = self.settings["model"]
        self.require(self.model["type"] == "BPE", "a BPE model")
        self.require(
            not self.model.get("dropout") and not self.model.get("ignore_merges"),
            "plain merging",
        )
        options = ("single_word", "lstrip", "rstrip", "normalized")
        all_literal = not any(
            token[option]
            for token in self.settings["added_tokens"]
            for option in options
        )
        self.require(all_literal, "added tokens that match literally")

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a local file."""
        return cls(Path(path).read_text("utf-8"))

    @staticmethod
    def require(condition: bool, requirement: str) -> None:
        """Raise ValueError if `condition` is false, to reject tokenizers whose output an operator cannot reproduce."""
        if not condition:
            raise ValueError(f"This operator needs a tokenizer with {requirement}")

    @cached_property
    def special_ids(self) -> dict[str, int]:
        """Mapping of special tokens to ids, longest first. Each encodes as a single token wherever it occurs."""
        tokens = sorted(
            self.settings["added_tokens"], key=lambda token: -len(token["content"])
        )
        return {token["content"]: token["id"] for token in tokens}

    def merges(self) -> list[list[str]]:
        """Return the BPE merge pairs in priority order."""
        return [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in self.model["merges"]
        ]
