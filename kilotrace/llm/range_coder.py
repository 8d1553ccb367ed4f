"""An adaptive context-mixing range coder for one block of token ids.

The block is split into lanes of consecutive ids that advance in lockstep, each with its own coder state, so
one step takes a few vectorized operations. All lanes share one model, which is reset for every block and
updated after every step. The coder uses exact integer arithmetic, so decoding is platform independent.
"""

from itertools import batched

import numpy as np

from kilotrace.llm.arrays import lengths_to_offsets, take_unchecked

MAX_VOCABULARY = 1 << 19

_LANE_LENGTH = 512
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
# A range spans four 16-bit digits. Renormalization keeps it above 2^46 by shifting up to two digits per id.
_DIGIT_BITS = 16
_RANGE_DIGITS = 4
_FULL_RANGE = (1 << 62) - 1
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_MIXER_CONTEXTS = 2 << 2 * _CONFIDENCE_BITS
_ORDER_2_SLOTS = 1 << 18
_REFRESH_STEPS = 128
# Adjacent order-0 cumulative frequencies usually map to the same id, so one lookup entry covers a whole bucket.
_BUCKET_BITS = 5
# Batch sizes small enough to keep ids and digits in the CPU cache while they are transposed or summed.
_LANES_AT_ONCE, _STEPS_AT_ONCE = 64, 16


class _ContextMixingModel:
    """P(id) = w0 * frequency(id) + w1 * [id is the order-1 prediction] + w2 * [id is the order-2 prediction].

    Each context predicts the next id by a running majority vote over its successors, using the vote counter
    as confidence. Weights are learned separately for each mixer context (``_situation``), which combines
    the confidence of both predictions and whether they agree.

    Per-lane values use the narrowest dtype that fits, to maximize SIMD throughput.
    """

    def __init__(self, vocabulary: int, n_lanes: int):
        self._counts = np.zeros(vocabulary, np.int64)
        self._unseen: list[np.ndarray] = []
        self._votes = np.zeros(vocabulary + _ORDER_2_SLOTS, np.int32)
        self._outcomes = np.tile(np.array([[30], [1], [1]]), _MIXER_CONTEXTS)
        self._contexts = np.tile(np.array([[0], [vocabulary]]), n_lanes)
        self._previous = np.zeros(n_lanes, np.uint32)
        self._bonus = np.empty((2, n_lanes), np.int32)
        self._step = 0

    def _refresh(self) -> None:
        """Update the order-0 counts and rescale them to a fixed total, giving every id a nonzero frequency."""
        for batch in batched(self._unseen, _STEPS_AT_ONCE):
            self._counts += np.bincount(
                np.concatenate(batch, dtype=np.intp), minlength=len(self._counts)
            )
        min_cumulative = np.arange(len(self._counts) + 1)
        free_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        smoothed = 64 * lengths_to_offsets(self._counts) + min_cumulative
        self._below = (smoothed * free_mass // smoothed[-1] + min_cumulative).astype(
            np.int32
        )
        self._unseen, self._owners = [], None

    def predict(self) -> None:
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._refresh()
        self._held = take_unchecked(self._votes, self._contexts)
        self._guesses = self._held >> _CONFIDENCE_BITS
        self._confidence = self._held.astype(np.uint8) & _MAX_CONFIDENCE
        confidence_pair = (
            self._confidence[0] * (_MAX_CONFIDENCE + 1) + self._confidence[1]
        )
        self._situation = (
            confidence_pair
            + confidence_pair
            + (self._guesses[0] == self._guesses[1]).view(np.uint8)
        )

        weight_table = (
            self._outcomes[1:]
            * ((1 << _WEIGHT_BITS) - 1)
            // np.add.reduce(self._outcomes)
        ).astype(np.int32)
        weights = self._bonus
        mixer_context = self._situation.astype(np.intp)
        take_unchecked(weight_table[0], mixer_context, weights[0])
        take_unchecked(weight_table[1], mixer_context, weights[1])
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0]
        self._base_weight -= weights[1]
        weights <<= _FREQUENCY_BITS

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``, by subtracting the predictions' probability mass."""
        starts = take_unchecked(self._below, self._guesses)
        starts *= self._base_weight
        in_order = self._guesses[0] <= self._guesses[1]
        starts[1] += self._bonus[0] * in_order.astype(np.int32)
        starts[0] += self._bonus[1] * (~in_order).astype(np.int32)
        extra_mass = np.maximum(targets, starts)
        extra_mass -= starts
        np.minimum(extra_mass, self._bonus, out=extra_mass)
        base_targets = (targets - extra_mass[0] - extra_mass[1]).astype(np.float64)
        # float64 division is faster than integer division, and values this small never round up to the next integer.
        base_targets /= self._base_weight.astype(np.float64)
        return self._owners_of(base_targets.astype(np.int32))

    def _owners_of(self, targets: np.ndarray) -> np.ndarray:
        """Map order-0 cumulative frequencies to ids. Only buckets with multiple ids need the full lookup table."""
        vocabulary = len(self._counts)
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(vocabulary, dtype=np.min_scalar_type(vocabulary)),
                np.diff(self._below),
            )
            buckets = self._owners.reshape(-1, 1 << _BUCKET_BITS)
            self._sole_owners = np.where(
                buckets[:, 0] == buckets[:, -1], buckets[:, 0], vocabulary
            )
        ids = take_unchecked(self._sole_owners, targets >> _BUCKET_BITS)
        (ambiguous,) = (ids == vocabulary).nonzero()
        ids[ambiguous] = take_unchecked(self._owners, targets[ambiguous])
        return ids

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width of each lane's id in the mixed distribution, and update the model."""
        indices = ids.astype(np.intp)
        deltas = ids - self._guesses
        hits = deltas == 0
        start = take_unchecked(self._below, indices)
        width = take_unchecked(self._below[1:], indices)
        width -= start
        for values, has_bonus in ((start, deltas > 0), (width, hits)):
            bonus = has_bonus.astype(np.int32)
            bonus *= self._bonus
            values *= self._base_weight
            values += bonus[0]
            values += bonus[1]

        order_1, order_2 = hits.view(np.uint8)
        outcome = (
            np.maximum(order_1, order_2 + order_2).astype(np.int16) * _MIXER_CONTEXTS
            + self._situation
        )
        self._outcomes += np.bincount(outcome, minlength=self._outcomes.size).reshape(
            self._outcomes.shape
        )
        self._unseen.append(ids)
        self._vote(deltas, hits)
        self._move_contexts(ids)
        self._step += 1
        return start.astype(np.int64), width.astype(np.int64)

    def _vote(self, deltas: np.ndarray, hits: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. If already zero, predict the observed id."""
        no_confidence = self._confidence == 0
        change = (hits & (self._confidence < _MAX_CONFIDENCE)).view(np.int8) - (
            ~(hits | no_confidence)
        ).view(np.int8)
        id_updates = no_confidence.astype(np.int32)
        id_updates *= deltas
        id_updates <<= _CONFIDENCE_BITS
        self._held += id_updates
        self._held += change.astype(np.int32)
        self._votes[self._contexts.ravel()] = self._held.ravel()

    def _move_contexts(self, ids: np.ndarray) -> None:
        bigram_slots, self._previous = self._previous * 0x9E3779B1, ids.view(np.uint32)
        bigram_slots >>= 7
        bigram_slots += self._previous
        bigram_slots &= _ORDER_2_SLOTS - 1
        bigram_slots += len(self._counts)
        self._contexts[0], self._contexts[1] = ids, bigram_slots


def _compute_lane_layout(count: int) -> tuple[int, int]:
    """Return the number of lanes and the number of steps per lane."""
    n_lanes = max(1, -(-count // _LANE_LENGTH))
    return n_lanes, -(-count // n_lanes)


def _lane_groups(n_lanes: int) -> list[slice]:
    return [
        slice(lane, lane + _LANES_AT_ONCE) for lane in range(0, n_lanes, _LANES_AT_ONCE)
    ]


def _digits_to_shift(range_size: np.ndarray) -> np.ndarray:
    needs_one = range_size <= _FULL_RANGE >> _DIGIT_BITS
    needs_two = range_size <= _FULL_RANGE >> 2 * _DIGIT_BITS
    return needs_one.view(np.uint8) + needs_two.view(np.uint8)


def compress(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode ids below ``vocabulary`` as big-endian 16-bit digits: the lane lengths, then each lane's data."""
    if (
        not 0 < vocabulary <= MAX_VOCABULARY
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocabulary
    ):
        raise ValueError(
            f"Ids must lie within the vocabulary, which may have at most {MAX_VOCABULARY} entries"
        )
    n_lanes, n_steps = _compute_lane_layout(len(ids))
    by_lane = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps)
    by_step = np.empty((n_steps, n_lanes), np.int32)
    for group in _lane_groups(n_lanes):
        by_step[:, group] = by_lane[group].T

    model = _ContextMixingModel(vocabulary, n_lanes)
    range_size = np.full(n_lanes, _FULL_RANGE)
    addends = np.empty((n_steps, n_lanes), np.int64)
    shifts = np.zeros((n_steps + 1, n_lanes), np.int16)
    for step, step_ids in enumerate(by_step):
        model.predict()
        start, width = model.advance(step_ids)
        range_size >>= _TOTAL_BITS
        np.multiply(range_size, start, out=addends[step])
        range_size *= width
        n_digits = _digits_to_shift(range_size)
        range_size <<= (_DIGIT_BITS * n_digits).astype(np.int64)
        np.add(shifts[step], n_digits, out=shifts[step + 1])

    lengths = shifts[-1] + _RANGE_DIGITS
    encoded_groups = (
        _accumulate_digits(addends[:, group], shifts[:, group])
        for group in _lane_groups(n_lanes)
    )
    return b"".join([lengths.astype(">u2").tobytes(), *encoded_groups])


def _accumulate_digits(addends: np.ndarray, shifts: np.ndarray) -> bytes:
    """Build each lane's output digits by summing its addends, each offset by the digits shifted before its step."""
    offsets = lengths_to_offsets(shifts[-1] + _RANGE_DIGITS)
    sums = np.zeros(offsets[-1], "<i8")
    np.add.at(
        sums,
        (offsets[:-1] + (_RANGE_DIGITS - 1) + shifts[:-1]).ravel(),
        addends.ravel(),
    )
    parts = sums.view("<u2").reshape(-1, _RANGE_DIGITS)
    digits = parts[:, 0].astype(np.int32)
    for lag in range(1, _RANGE_DIGITS):
        digits[:-lag] += parts[lag:, lag]
    return _propagate_carries(digits).astype(">u2").tobytes()


def _propagate_carries(digits: np.ndarray) -> np.ndarray:
    """Carry overflow into the preceding digit: one full pass, then only for the digits that overflow again."""
    mask = (1 << _DIGIT_BITS) - 1
    result = digits & mask
    result[:-1] += digits[1:] >> _DIGIT_BITS
    overflows = np.flatnonzero(result > mask)
    while len(overflows):
        result[overflows] &= mask
        result[overflows - 1] += 1
        overflows = overflows[result[overflows - 1] > mask] - 1
    return result


def _floor_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Compute ``dividend // divisor`` in float64 and correct any overestimate. The quotient must fit in 31 bits."""
    estimate = dividend.astype(np.float64)
    estimate /= divisor.astype(np.float64)
    estimate += 0.5
    quotients = estimate.astype(np.int32)
    quotients -= (quotients.astype(np.int64) * divisor > dividend).astype(np.int32)
    return quotients


def decompress(payload: bytes, count: int, vocabulary: int) -> np.ndarray:
    """Decode ``count`` ids from a payload produced by :func:`compress`."""
    n_lanes, n_steps = _compute_lane_layout(count)
    stream = np.frombuffer(payload + bytes(4), ">u2").astype(np.uint32)
    digit_pairs = stream[:-1] << _DIGIT_BITS | stream[1:]
    position = n_lanes + lengths_to_offsets(stream[:n_lanes])[:-1]
    code = (
        digit_pairs[position].astype(np.int64) << 2 * _DIGIT_BITS
        | digit_pairs[position + 2]
    )
    position += _RANGE_DIGITS

    model = _ContextMixingModel(vocabulary, n_lanes)
    range_size = np.full(n_lanes, _FULL_RANGE)
    by_step = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in by_step:
        model.predict()
        range_size >>= _TOTAL_BITS
        step_ids[:] = model.locate(_floor_divide(code, range_size))
        start, width = model.advance(step_ids)
        start *= range_size
        code -= start
        range_size *= width
        n_digits = _digits_to_shift(range_size)
        n_bits = _DIGIT_BITS * n_digits
        next_digits = take_unchecked(digit_pairs, position)
        next_digits >>= (2 * _DIGIT_BITS - n_bits).astype(np.uint32)
        n_bits = n_bits.astype(np.int64)
        range_size <<= n_bits
        code <<= n_bits
        code |= next_digits.astype(np.int64)
        position += n_digits.astype(np.int64)

    by_lane = np.empty((n_lanes, n_steps), np.int32)
    for group in _lane_groups(n_lanes):
        by_lane[group] = by_step[:, group].copy().T
    return by_lane.ravel()[:count]
