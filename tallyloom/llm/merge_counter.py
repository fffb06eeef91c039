"""Count byte-pair encoding (BPE) tokens with a deterministic finite-state transducer.

A token sequence is the BPE encoding of its text if and only if no two adjacent tokens would have
been merged across their boundary (Berglund and van der Merwe, 2023). Of all tokens ending at a
given byte, exactly one can therefore follow the last token of the preceding text, and the token
count at that byte is the count of the preceding text plus one.

A state consists of the last token and the *pending* tokens: partial matches that can follow their
predecessor and match every byte read since. A transition emits the change in token count, which is
zero or negative when a longer token replaces shorter ones. The state space is finite but too large
to enumerate, so transitions are compiled lazily on first use.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_UNKNOWN = -1


class _PendingTokens(NamedTuple):
    """Partially matched tokens that started ``depth`` bytes and ``since`` tokens ago.

    ``tokens`` is a bitmask in which bit ``i`` represents token ID ``first + i``.
    """

    depth: int
    since: int
    first: int
    tokens: int


_State = tuple[int | None, tuple[_PendingTokens, ...]]


class BpeTokenCounter:
    """Lazily compiled transducer that counts BPE tokens.

    Token IDs are assigned in byte order, so tokens with a common prefix have contiguous IDs.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        byte_tokens = [bytes([byte]) for byte in range(256)]
        self._tokens = sorted({*byte_tokens, *(left + right for left, right in merges)})
        token_ids = {token: index for index, token in enumerate(self._tokens)}
        self._byte_starts = [
            *(token_ids[token] for token in byte_tokens),
            len(token_ids),
        ]

        # Maps a merged token's ID to (merge rank, right token ID).
        self._made_by: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            has_unknown_part = any(
                len(p) > 1 and token_ids.get(p) not in self._made_by
                for p in (left, right)
            )
            if has_unknown_part or token_ids[left + right] in self._made_by:
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            self._made_by[token_ids[left + right]] = rank, token_ids[right]

        # Maps (left token ID, next byte) to its merges, each with a bitmask of the tokens it blocks:
        # the right token, and any token that extends it through merges of equal or later rank.
        self._merges_after = defaultdict(list)
        extension_masks = [1] * len(token_ids)
        for rank, (left, right) in reversed(list(enumerate(merges))):
            merged_id, left, right_id = (
                token_ids[left + right],
                token_ids[left],
                token_ids[right],
            )
            extension_masks[left] |= extension_masks[merged_id] << (merged_id - left)
            self._merges_after[left, right[0]].append(
                (rank, right_id, extension_masks[right_id])
            )
        self.forget()

    @property
    def state_count(self) -> int:
        return len(self._states)

    def forget(self) -> None:
        """Clear the transition cache. Transitions are recompiled on demand, so counts don't change."""
        self._states: list[_State] = [(None, ())]
        self._state_numbers = {self._states[0]: 0}
        self._followers: dict[tuple[int | None, int], int] = {}
        self.targets = np.full(256, _UNKNOWN, np.int32)
        self.outputs = np.zeros(256, np.int16)

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        transitions = states.astype(np.intp) * 256 + symbols
        for transition in set(
            transitions[self.targets[transitions] == _UNKNOWN].tolist()
        ):
            next_state, count_delta = self._advance(
                self._states[transition // 256], transition % 256
            )
            target = self._number(next_state)
            self.targets[transition], self.outputs[transition] = target, count_delta
        return transitions

    def _number(self, state: _State) -> int:
        if state not in self._state_numbers:
            self._state_numbers[state] = len(self._states)
            self._states.append(state)
            if 256 * len(self._states) > (size := len(self.targets)):
                self.targets = np.pad(self.targets, (0, size), constant_values=_UNKNOWN)
                self.outputs = np.pad(self.outputs, (0, size))
        return self._state_numbers[state]

    def _advance(self, state: _State, byte: int) -> tuple[_State, int]:
        last_token, pending = state
        new_group = _PendingTokens(
            1, 0, self._byte_starts[byte], self._may_follow(last_token, byte)
        )
        matching = [*(self._narrow(group, byte) for group in pending), new_group]
        completed = next(
            g
            for g in matching
            if g.tokens & 1 and len(self._tokens[g.first]) == g.depth
        )
        count_delta = 1 - completed.since

        next_pending = []
        for group in matching:
            if mask := group.tokens - (group is completed):
                shift = (mask & -mask).bit_length() - 1
                since = group.since + count_delta
                next_pending.append(
                    _PendingTokens(
                        group.depth, since, group.first + shift, mask >> shift
                    )
                )
        return (completed.first, tuple(next_pending)), count_delta

    def _narrow(self, group: _PendingTokens, byte: int) -> _PendingTokens:
        """Filter the pending tokens to those whose next byte is ``byte``."""
        depth, since, first, mask = group
        prefix = self._tokens[first][:depth]
        end = first + mask.bit_length()
        start = bisect_left(self._tokens, prefix + bytes([byte]), first, end)
        if byte < 255:
            end = bisect_left(self._tokens, prefix + bytes([byte + 1]), start, end)
        return _PendingTokens(
            depth + 1, since, start, (mask >> (start - first)) % (1 << (end - start))
        )

    def _may_follow(self, last_token: int | None, byte: int) -> int:
        """Return a bitmask of tokens starting with ``byte`` that won't merge with ``last_token``."""
        if (last_token, byte) not in self._followers:
            start, end = self._byte_starts[byte : byte + 2]
            allowed_mask = (1 << (end - start)) - 1
            # Walk down the right spine of the last token's merge tree. Each node can merge across
            # the boundary only before the rank at which it is merged into its parent.
            node, rank_limit = last_token, len(self._made_by)
            while node is not None:
                for rank, right_id, blocked_mask in self._merges_after.get(
                    (node, byte), ()
                ):
                    if rank < rank_limit:
                        allowed_mask &= ~(blocked_mask << (right_id - start))
                rank_limit, node = self._made_by.get(node, (0, None))
            self._followers[last_token, byte] = allowed_mask
        return self._followers[last_token, byte]
