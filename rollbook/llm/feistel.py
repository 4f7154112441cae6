"""Format-preserving encryption over an arbitrary integer range (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class FeistelCipher:
    """A balanced Feistel network with cycle walking. Set `backwards` to decrypt.

    Each `tweak` selects an independent permutation under the same key.
    """

    def __init__(self, key: bytes, backwards: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._backwards = backwards

    def _through_rounds(self, value: int, modulus: int, domain: bytes) -> int:
        n_bytes = modulus.bit_length() // 8 + 9

        def round_function(round_index: int, half: int) -> int:
            message = self._key + domain + bytes([round_index]) + half.to_bytes(n_bytes)
            return int.from_bytes(hashlib.shake_256(message).digest(n_bytes))

        left, right = divmod(value, modulus)
        if self._backwards:
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        return left * modulus + right

    def number(self, value: int, bound: int, tweak: str) -> int:
        """Apply the keyed permutation of `range(bound)` to `value`."""
        modulus = math.isqrt(bound - 1) + 1
        domain = f"{tweak}/{bound:x}/".encode()
        value = self._through_rounds(value, modulus, domain)
        while value >= bound:
            value = self._through_rounds(value, modulus, domain)
        return value

    def fields(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute `values` as one mixed-radix number, keeping each field within its alphabet."""
        rank = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(rank, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
