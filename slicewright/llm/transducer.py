"""Byte-pair encoding as a finite-state transducer, and decoding as a UTF-8 state machine."""

from os.path import commonprefix

Tokens = tuple[int, ...]
# A candidate tokenization of the input so far: the tokens not yet emitted and a prefix of the next token.
Hypothesis = tuple[Tokens, bytes]


def bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Apply reference BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    no_merge = float("inf")
    pair_ranks = [ranks.get(piece[i : i + 2], no_merge) for i in range(len(piece) - 1)]
    while pair_ranks and (min_rank := min(pair_ranks)) != no_merge:
        i = pair_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del pair_ranks[i]
        if i:
            pair_ranks[i - 1] = ranks.get(parts[i - 1] + parts[i], no_merge)
        if i < len(pair_ranks):
            pair_ranks[i] = ranks.get(parts[i] + parts[i + 1], no_merge)
    return parts


class Transducer:
    """Reads a piece byte by byte and emits each token as soon as no later byte can change it.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of
    its own bytes (Berglund and van der Merwe, 2023). This yields a nondeterministic automaton over
    candidate token boundaries. Each state here is a set of active hypotheses, and their common token
    prefix is emitted. A hypothesis is pruned within the length of the longest token, so the
    lookahead depends on the vocabulary and not on the input.

    States and arcs are built lazily, and the cache is cleared when it reaches ``max_states``.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a rank for every single byte")
        self._ranks, self._max_states = ranks, max_states
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            p: p for token in ranks for p in (token[: n + 1] for n in range(len(token)))
        }
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids of one split-pattern match. A piece in the vocabulary is a single token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        arcs, state, ids = self._arcs, 0, []
        for byte in piece:
            state, output = arcs.get(state | byte) or self._add_arc(state, byte)
            ids += output
        ids += self._endings[state >> 8]
        return ids

    @property
    def n_states(self) -> int:
        return len(self._guesses)

    def _forget(self) -> None:
        """Reset the cache to the start state. State ids are multiples of 256, so ``state | byte`` keys an arc."""
        self._arcs.clear()
        self._states: dict[tuple[Hypothesis, ...], int] = {}
        self._guesses: list[tuple[Hypothesis, ...]] = [()]
        self._endings: list[Tokens] = [()]
        self._neighbours: dict[Tokens, bool] = {}

    def _add_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        symbol, prefixes = bytes([byte]), self._prefixes
        hypotheses = [
            (tokens, extended)
            for tokens, prefix in self._guesses[state >> 8]
            if (extended := prefixes.get(prefix + symbol))
        ]
        hypotheses.append((self._endings[state >> 8], prefixes[symbol]))
        output = commonprefix([tokens for tokens, _ in hypotheses])
        target = tuple(
            [(tokens[len(output) :], prefix) for tokens, prefix in hypotheses]
        )
        if self.n_states >= self._max_states or len(self._arcs) >= 2 * self._max_states:
            self._forget()
            return self._state_of(target), output
        arc = self._arcs[state | byte] = self._state_of(target), output
        return arc

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        if hypotheses not in self._states:
            self._states[hypotheses] = len(self._guesses) << 8
            self._guesses.append(hypotheses)
            # If the input ends in this state, exactly one hypothesis is valid.
            completed = (
                (*tokens, self._ranks[prefix])
                for tokens, prefix in hypotheses
                if prefix in self._ranks
            )
            self._endings.append(
                next(tokens for tokens in completed if self._stay_apart(tokens[-2:]))
            )
        return self._states[hypotheses]

    def _stay_apart(self, tokens: Tokens) -> bool:
        if tokens not in self._neighbours:
            parts = [self._spelling[token] for token in tokens]
            self._neighbours[tokens] = bpe_merge(b"".join(parts), self._ranks) == parts
        return self._neighbours[tokens]


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles tokens ending in the middle of a character.

    Invalid bytes are replaced with U+FFFD, exactly as if the whole input were decoded at once.
    """

    # Well-formed UTF-8 (Unicode, table 3-7): the valid continuation byte ranges for each lead byte.
    _ANY = range(0x80, 0xC0)
    _FOLLOWING = (
        (range(0xC2, 0xE0), (_ANY,)),
        (range(0xE0, 0xE1), (range(0xA0, 0xC0), _ANY)),
        (range(0xE1, 0xED), (_ANY, _ANY)),
        (range(0xED, 0xEE), (range(0x80, 0xA0), _ANY)),
        (range(0xEE, 0xF0), (_ANY, _ANY)),
        (range(0xF0, 0xF1), (range(0x90, 0xC0), _ANY, _ANY)),
        (range(0xF1, 0xF4), (_ANY, _ANY, _ANY)),
        (range(0xF4, 0xF5), (range(0x80, 0x90), _ANY, _ANY)),
    )
    _AWAITED = {
        byte: continuations
        for lead_bytes, continuations in _FOLLOWING
        for byte in lead_bytes
    }

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data`` and buffer any incomplete trailing sequence."""
        data = self._held + data
        # Track the expected continuation bytes. UTF-8 is self-synchronizing, so the last three bytes suffice.
        expected, n_pending = (), 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = self._AWAITED.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if expected else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended mid-character. The decoder can then be reused."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
