"""Streaming Viterbi search for subword segmentation.

Each character boundary stores one backpointer: the last piece on the best path to it. Future pieces
can only start within the maximum piece length of the latest boundary. Once the paths to all those
boundaries converge, everything before the convergence point is final and is flushed.

A unigram model selects the path with the highest total score. BPE scores are merge ranks, so their
sum is meaningless. The BPE encoding is the unique path on which every adjacent pair of pieces is
the BPE encoding of its concatenation, so the same search finds it by allowing only such transitions.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sized

_UNKNOWN_PENALTY = 10.0
_NO_MERGE = float("-inf")
_MAX_CACHE_BYTES = 160_000_000
_CACHE_ENTRY_BYTES = 112

Step = tuple[str, float]


class BoundedCache(dict):
    """Memoizes a function, clearing all entries when their estimated size exceeds 160 MB."""

    def __init__(self, function: Callable) -> None:
        self._function, self._bytes = function, 0

    def __missing__(self, key: Sized) -> object:
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += _CACHE_ENTRY_BYTES + 3 * len(key)
        value = self[key] = self._function(key)
        return value


class StreamingViterbi:
    """Segments text into the pieces in ``scores``, falling back to single unknown characters."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        self._prefixes = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._advance = BoundedCache(self._read)
        self._may_follow = BoundedCache(
            lambda pair: self._merged("".join(pair))[-2:] == list(pair)
        )
        self._choose = self._merge_consistent if by_merges else self._likeliest

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Segment a character stream, yielding each piece shortly after it becomes final."""
        window: list[Step] = [("", 0.0)]
        active_prefix, next_check = "", self._longest
        transitions = self._advance
        select_step = self._choose
        for character in characters:
            active_prefix, candidates = transitions[active_prefix + character]
            window.append(select_step(candidates, window))
            if len(window) > next_check:
                convergence_point = _find_convergence_point(window, len(active_prefix))
                yield from _backtrack(window, convergence_point)
                del window[:convergence_point]
                next_check = max(self._longest, 2 * len(window))
        yield from _backtrack(window, len(window) - 1)

    def _read(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix of ``text`` that starts a piece, and candidate final pieces."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _likeliest(self, candidates: list[str], window: list[Step]) -> Step:
        best = None
        for piece in candidates:
            score = window[-len(piece)][1] + self._scores.get(
                piece, self._unknown_score
            )
            if best is None or score > best[1]:
                best = piece, score
        return best

    def _merge_consistent(self, candidates: list[str], window: list[Step]) -> Step:
        """Select the BPE-consistent candidate. Exactly one exists, so the shortest needs no check."""
        for piece in candidates:
            if len(piece) == 1 or self._may_follow[window[-len(piece)][0], piece]:
                break
        return piece, 0.0

    def _merged(self, text: str) -> list[str]:
        """Return the BPE pieces of a short text, preceded by the empty start-of-path sentinel."""
        pieces, get_score = ["", *text], self._scores.get
        merge_scores = [
            _NO_MERGE,
            *(get_score(a + b, _NO_MERGE) for a, b in zip(text, text[1:])),
        ]
        while (best_score := max(merge_scores)) > _NO_MERGE:
            index = merge_scores.index(best_score)
            pieces[index] += pieces.pop(index + 1)
            del merge_scores[index]
            if index > 1:
                merge_scores[index - 1] = get_score(
                    pieces[index - 1] + pieces[index], _NO_MERGE
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    pieces[index] + pieces[index + 1], _NO_MERGE
                )
        return pieces


def _find_convergence_point(window: list[Step], lookback: int) -> int:
    """Find the last boundary shared by all paths ending within ``lookback`` of the window's end."""
    heads = set(range(len(window) - 1 - lookback, len(window)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(window[latest][0]))
    return heads.pop()


def _backtrack(window: list[Step], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        piece = window[boundary][0]
        pieces.append(piece)
        boundary -= len(piece)
    return pieces[::-1]
