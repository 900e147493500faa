"""Lower-case words of a text, as UTF-8 bytes.

A word is a run of ASCII letters, digits and characters beyond ASCII. Only A-Z
change case.
"""

from __future__ import annotations

from collections.abc import Iterator

#: What each byte becomes: A-Z their small letters, separators a blank.
TABLE = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
#: A long text is split piece by piece, so that its list of words stays small.
PIECE_BYTES = 1 << 20


def words(text: str | None, piece: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of each piece of a text in turn; pieces end between words, and null has none."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(TABLE)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + piece)
        end = len(data) if end < 0 else end
        if found := data[start:end].split():
            yield found
        start = end
