"""Format-preserving encryption of integer ranges and strings.

A Feistel network permutes the smallest square domain that covers the range, and cycle walking
re-encrypts out-of-range results (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
"""

import hashlib
from collections.abc import Callable
from math import isqrt, prod
from string import ascii_lowercase, digits

ROUNDS = 10
# Characters are substituted within their own alphabet: digits, Latin, accented Latin or Cyrillic.
ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)

_ALPHABET_BY_CHAR = {
    char: cased
    for lower in ALPHABETS
    for cased in (lower, lower.upper())
    for char in cased
}


class FeistelCipher:
    """A keyed permutation, or its inverse. Each `tweak` selects a different permutation."""

    def __init__(self, key: bytes, inverse: bool = False):
        if len(key) < 16:
            raise ValueError("the key needs at least 16 bytes")
        self._key = hashlib.sha256(key).digest()
        self._inverse = inverse

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute `value` among the valid integers below `size`. The input must be one of them."""
        modulus = isqrt(size - 1) + 1
        while True:
            value = self._square(value, modulus, f"{tweak}:{size}")
            if value < size and is_valid(value):
                return value

    def text(
        self, value: str, tweak: str, is_valid: Callable[[str], bool] = lambda _: True
    ) -> str:
        """Permute `value` among the valid strings of the same format.

        Case and separators are preserved and do not affect the permutation.
        """
        alphabets = [_ALPHABET_BY_CHAR.get(char, char) for char in value]
        encoded = 0
        for char, alphabet in zip(value, alphabets):
            encoded = encoded * len(alphabet) + alphabet.index(char)

        def decode(number: int) -> str:
            chars = []
            for alphabet in reversed(alphabets):
                number, index = divmod(number, len(alphabet))
                chars.append(alphabet[index])
            return "".join(reversed(chars))

        size = prod(map(len, alphabets))
        return decode(
            self.number(encoded, size, tweak, lambda result: is_valid(decode(result)))
        )

    def _square(self, value: int, modulus: int, tweak: str) -> int:
        def round_function(round_index: int, half: int) -> int:
            hasher = hashlib.shake_256(
                self._key + f"{round_index}:{half}:{tweak}".encode()
            )
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 16))

        left, right = divmod(value, modulus)
        if self._inverse:
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        return left * modulus + right
