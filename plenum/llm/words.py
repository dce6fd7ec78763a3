"""Words as the benchmark operators read them: runs of ASCII letters and digits and of all other characters, A-Z as a-z."""

from __future__ import annotations

FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()
