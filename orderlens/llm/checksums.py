"""Checksum validation to distinguish account and tax numbers from arbitrary digit sequences."""

from collections.abc import Sequence
from itertools import cycle


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in a string as integers."""
    return [int(character) for character in value if "0" <= character <= "9"]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN (ISO 13616), ignoring spaces."""
    iban = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def passes_mod_11(digits: Sequence[int], max_weight: int) -> bool:
    """Validate both check digits of a Brazilian tax ID (``max_weight``: 11 for CPF, 9 for CNPJ)."""

    def compute_check_digit(payload: Sequence[int]) -> int:
        weights = cycle(range(2, max_weight + 1))
        return (
            -sum(digit * weight for digit, weight in zip(reversed(payload), weights))
            % 11
            % 10
        )

    return len(set(digits)) > 1 and all(
        compute_check_digit(digits[:i]) == digits[i] for i in (-2, -1)
    )
