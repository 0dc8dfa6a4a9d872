"""Byte-pair merges as a left-to-right scan.

Byte-pair encoding merges the adjacent pair of lowest rank (the leftmost of
equals) until none is left. A sequence of tokens is the encoding of its text
exactly when each two neighbours are: no merge would ever cross the border
between them. So the last token of every prefix can be found from left to
right, and with it the token count of every prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

NEVER = float("inf")


class Merges:
    """Merge rules over symbols, given by ``rank(a, b)`` (``NEVER``: not merged).

    ``symbols(token)`` lists the smallest symbols of a token. ``memory`` bounds
    the number of remembered ``borders``, which a caller in a hurry may look up.
    """

    def __init__(
        self,
        rank: Callable[[str, str], float],
        symbols: Callable[[str], Sequence[str]] = list,
        memory: int = 250_000,
    ) -> None:
        self._rank = rank
        self._symbols = symbols
        self._memory = memory
        self._edges: dict[str, tuple[list, list] | None] = {}
        self.borders: dict[tuple[str, str], bool] = {}

    def edges(self, token: str) -> tuple[list, list] | None:
        """How the token's first and last symbols grow while it is built.

        Two lists of (symbol, rank of the merge that absorbs it), smallest
        symbol first; the token itself is never absorbed. None if merging the
        token's own symbols does not give the token.
        """
        if token not in self._edges:
            parts = list(self._symbols(token))
            first, last = [], []
            while len(parts) > 1:
                ranks = [self._rank(a, b) for a, b in zip(parts, parts[1:])]
                low = min(ranks)
                if low == NEVER:
                    break
                at = ranks.index(low)
                if at == 0:
                    first.append((parts[0], low))
                if at == len(parts) - 2:
                    last.append((parts[-1], low))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = [(token, NEVER)]
            self._edges[token] = (first + whole, last + whole) if len(parts) == 1 else None
        return self._edges[token]

    def border(self, a: str, b: str) -> bool:
        """Whether tokens ``a`` and ``b`` stay apart when they stand side by side."""
        known = self.borders.get((a, b))
        if known is not None:
            return known
        left, right = self.edges(a), self.edges(b)
        stays = left is not None and right is not None
        i = j = 0
        while stays:
            (x, x_gone), (y, y_gone) = left[1][i], right[0][j]
            rank = self._rank(x, y)
            if rank < x_gone and rank <= y_gone:
                stays = False
            elif x_gone == y_gone == NEVER:
                break
            elif x_gone <= y_gone:
                i += 1
            else:
                j += 1
        if len(self.borders) >= self._memory:
            self.borders.clear()
        self.borders[a, b] = stays
        return stays
