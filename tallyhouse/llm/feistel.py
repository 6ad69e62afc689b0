"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). The round function is keyed SHAKE-256.
"""

import hashlib
import math

_ROUNDS = 12


class Feistel:
    """A keyed Feistel cipher over integer ranges. Set ``inverse`` to decrypt."""

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        if len(key) < 16:
            raise ValueError("the key must have at least 16 bytes")
        self._key = hashlib.sha256(key).digest()
        self._inverse = inverse

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute a value within ``range(domain_size)``. Each domain size and tweak selects its own permutation."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hasher = hashlib.shake_256(
            self._key + f"{domain_size:x}:{tweak}\0".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(f"{round_index}:{half:x}".encode())
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 16), "big")

        while True:
            left, right = divmod(value, modulus)
            if self._inverse:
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
            value = left * modulus + right
            if value < domain_size:
                return value
