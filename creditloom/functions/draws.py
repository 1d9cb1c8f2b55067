"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike `rand()`, they do not depend on row order or partitioning and are stable across task retries.
Different salts produce independent values.
"""

from creditloom.functions.text import literal

SEED = 42


def random_ticket(key: str, salt: str, seed: int = SEED) -> str:
    """Return a 64-bit hash of `key`, usable as a random sort key."""
    return f"xxhash64({seed}L, {literal(salt)}, {key})"


def random_index(key: str, salt: str, num_choices: int | str, seed: int = SEED) -> str:
    """Return a pseudo-random integer in [0, `num_choices`)."""
    return f"pmod({random_ticket(key, salt, seed)}, {num_choices})"


def random_unit(key: str, salt: str, seed: int = SEED) -> str:
    """Return a pseudo-random double in [0, 1)."""
    return f"(shiftrightunsigned({random_ticket(key, salt, seed)}, 11) / {literal(2.0**53)})"
