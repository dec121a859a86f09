"""Load vocabulary files of public tokenizers in a form that can be broadcast to executors."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

# Limit the file size because the vocabulary is broadcast. Public ones are only a few megabytes.
MAX_FILE_BYTES = 128 * 1024**2
LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a vocabulary file and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read a vocabulary file on the driver; ``folder`` defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in LIBRARIES:
            raise ValueError(f"{path} is not one of the kinds {', '.join(LIBRARIES)}")
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 of the vocabulary and library version, since either can change token counts."""
        version_header = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(version_header + self.content).hexdigest()


def build_token_counter(library: str, content: bytes) -> Callable[[str], int]:
    """Return a function that counts tokens without special tokens, truncation or padding."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
