"""Cutting text where a byte-level tokenizer always cuts, so pieces can be remembered.

Byte-level tokenizers never join a character that is not white space with white space
after it.  A text cut before each such space therefore has the same tokens as its pieces,
one after the other, and most pieces of a corpus recur.

Nor do they join a letter or digit with a punctuation mark after it, or a single line end
with the characters around it.  A new piece is put together from its parts there, since a
word is often known before it is met in front of a comma.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import islice

# A space that belongs to a longer run of white space, or ends the text.
_WHITE_RUN = re.compile(r" (?!\S)")
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
# Between a letter or digit and a mark, and on both sides of a single line end.
_SEAM = re.compile(r"(?<=[0-9A-Za-zÀ-ÖØ-öø-ɏ])(?=[.,;:!?])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")
# Pieces kept in a worker's memory.  A full memory keeps the half that came first, since
# pieces that recur often are met early.
MAX_PIECES = 800_000
# Pieces handed over at a time.
_BLOCK = 50_000


def split_pieces(text: str) -> list[str]:
    """``text`` cut at single spaces; joined by spaces, the pieces give the text.

    Runs of white space stay within a piece, and only the first piece can be empty.
    """
    return _WORD_GAP.split(text) if _WHITE_RUN.search(text) else text.split(" ")


class PieceMemory:
    """Values of text pieces, worked out once per piece and worker.

    ``after_space`` takes pieces that each follow a space, hold none, begin and end with
    characters other than white space and hold no special string: they may be treated as one text,
    ``" " + " ".join(pieces)``.  ``any_text`` takes texts to be treated one by one.
    """

    def __init__(self, after_space: Callable[[list[str]], list], any_text: Callable[[list[str]], list],
                 specials: list[str]):
        self.after_space, self.any_text, self.specials = after_space, any_text, specials
        self.known: dict = {}
        self.known_first: dict = {}

    def values(self, texts: list[str | None]) -> Iterator[tuple[object, list]]:
        """For each text: the value of its first piece, and a list of the others'."""
        if len(self.known) + len(self.known_first) > MAX_PIECES:
            self.known = dict(islice(self.known.items(), len(self.known) // 2))
            self.known_first = dict(islice(self.known_first.items(), len(self.known_first) // 2))
        cut = [split_pieces(text or "") for text in texts]
        firsts = [pieces.pop(0) for pieces in cut]
        # Each piece is looked up once; places of new ones are filled in below.
        found = [list(map(self.known.get, pieces)) for pieces in cut]
        gaps = [[n for n, value in enumerate(values) if value is None] for values in found]
        new = {pieces[n] for pieces, places in zip(cut, gaps) for n in places}
        joined = {piece: parts for piece in new if not piece.isalnum() and len(parts := tuple(_SEAM.split(piece))) > 1}
        for special in self.specials:
            joined = {piece: parts for piece, parts in joined.items() if special not in piece}
        new.difference_update(joined)
        new.update({parts[0] for parts in joined.values()}.difference(self.known))
        new_firsts = list(set(firsts).union(*(parts[1:] for parts in joined.values())).difference(self.known_first))
        self.known_first.update(zip(new_firsts, self.any_text(new_firsts)))
        plain, other = [], []
        for piece in new:
            (other if piece[-1].isspace() or " " in piece else plain).append(piece)
        for special in self.specials:
            other += [piece for piece in plain if special in piece]
            plain = [piece for piece in plain if special not in piece]
        for lo in range(0, len(plain), _BLOCK):
            block = plain[lo:lo + _BLOCK]
            self.known.update(zip(block, self.after_space(block)))
        self.known.update(zip(other, self.any_text([" " + piece for piece in other])))
        for piece, (head, *tails) in joined.items():
            value = self.known[head]
            for tail in tails:
                value += self.known_first[tail]
            self.known[piece] = value
        for pieces, values, places in zip(cut, found, gaps):
            for n in places:
                values[n] = self.known[pieces[n]]
        return zip(map(self.known_first.__getitem__, firsts), found)
