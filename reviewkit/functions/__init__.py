"""Column expressions shared by the operators."""

from reviewkit.functions.decode import decode_base64_text, parse_epoch_seconds, utf8_length
from reviewkit.functions.text import STRIP_CHARS, token_pieces, tokenize_text

__all__ = [
    "decode_base64_text", "parse_epoch_seconds", "utf8_length",
    "STRIP_CHARS", "token_pieces", "tokenize_text",
]
