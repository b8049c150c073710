"""Words of a text, in the two forms the operators use, and a bounded memo."""

from __future__ import annotations

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def spaced_words(text: str | None) -> list[bytes]:
    """What stands between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(ALPHANUMERIC).split()


class Memo(dict):
    """Results of ``make`` by key; emptied when full, so memory stays bounded."""

    def __init__(self, make, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value
