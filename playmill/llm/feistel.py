"""A keyed permutation of bounded integers, implemented as a Spark expression.

Uses an alternating mixed-radix Feistel network with SHA-256 as the round function. Each round shifts every other
value, modulo its own range, by an offset derived from the key and the values left unchanged in that round.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from playmill.llm.frames import bind_once

ROUNDS = 10


class Feistel:
    """A permutation keyed by ``secret`` and ``tweak``, or its inverse. Each tweak gives an independent permutation."""

    def __init__(self, secret: str, tweak: str, inverse: bool = False):
        self._key = hmac.new(
            secret.encode(), tweak.encode(), hashlib.sha256
        ).hexdigest()
        self.inverse = inverse

    def __call__(
        self, values: Column, lower_bounds: Column, upper_bounds: Column
    ) -> Column:
        """Apply the permutation to an integer array, keeping each element within its inclusive bounds."""
        return bind_once(
            struct(lower_bounds.alias("lows"), upper_bounds.alias("highs")),
            lambda bounds: self._permute(values, bounds),
        )

    def _keyed_hash(self, *parts: Column) -> Column:
        return sha2(
            concat_ws("|", lit(self._key), *(part.cast("string") for part in parts)),
            256,
        )

    def _permute(self, values: Column, bounds: Column) -> Column:
        def serialize(numbers: Column) -> Column:
            return array_join(numbers.cast("array<string>"), ",")

        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_value(value: Column, index: Column, seed: Column) -> Column:
                low = bounds["lows"][index]
                high = bounds["highs"][index]
                shift = conv(
                    substring(self._keyed_hash(seed, index), 1, 15), 16, 10
                ).cast("long")
                shifted = low + pmod(
                    value - low + (-shift if self.inverse else shift), high - low + 1
                )
                return when(
                    (index + round_index) % 2 == 0, shifted.cast("int")
                ).otherwise(value)

            unchanged = F.filter(state, lambda _, index: (index + round_index) % 2 == 1)
            seed = self._keyed_hash(
                serialize(concat(bounds["lows"], bounds["highs"])),
                round_index,
                serialize(unchanged),
            )
            return bind_once(
                seed,
                lambda round_seed: transform(
                    state, lambda value, index: shift_value(value, index, round_seed)
                ),
            )

        rounds = sequence(lit(0), lit(ROUNDS - 1))
        return aggregate(
            reverse(rounds) if self.inverse else rounds,
            values.cast("array<int>"),
            apply_round,
        )
