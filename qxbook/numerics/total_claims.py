"""The distribution of a portfolio's total claims, computed by FFT convolution on a lattice.

Amounts are measured in lattice steps, a fixed fraction of the total's standard deviation. Policies
in the same bucket differ in size by less than one step. Each bucket's exact death count distribution
is scaled by its average policy size. The residual variance, including that of all policies smaller
than one step, is added back as a normal term.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from qxbook.numerics.plateaus import quantile_within

STEPS_PER_STD_DEV = 512

# By Cantelli's inequality, no quantile up to 99.9% lies more than 32 standard deviations from the
# mean. Larger policies are capped at this size on the lattice, and their excess is added to the
# tail mean exactly.
MAX_BUCKET = 32 * STEPS_PER_STD_DEV
MAX_CONFIDENCE_LEVEL = 0.999

# On the lattice, a cumulative probability this close to a level is indistinguishable from it. If
# that leaves the quantile uncertain by more than a few steps, it is refined by exact conditioning.
_ROUNDING_NOISE = 1e-10
_NEGLIGIBLE_STEPS = 4


def tail_measures(
    portfolio: pd.DataFrame, std_dev: float, levels: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the value at risk and the tail mean (TVaR) at each confidence level.

    ``portfolio`` holds ``lives``, ``cover`` and ``variance`` per ``bucket`` and ``qx``.
    """
    levels = np.asarray(levels)
    mean = portfolio["cover"] @ portfolio["qx"]
    if std_dev == 0:
        return np.full(len(levels), mean), np.full(len(levels), mean)
    step = std_dev / STEPS_PER_STD_DEV
    capped = portfolio[portfolio["bucket"] == MAX_BUCKET]
    excess = (capped["cover"] - capped["lives"] * MAX_BUCKET * step) * (
        capped["qx"] - capped["qx"].round()
    )
    offsets, pmf = _deviation_distribution(portfolio, step)
    totals = mean - excess.sum() + offsets * step
    value_at_risk, upper_bound = (
        totals[np.argmax(pmf.cumsum() >= levels[:, None] + margin, axis=1)]
        for margin in (-_ROUNDING_NOISE, _ROUNDING_NOISE)
    )
    for i in np.flatnonzero(upper_bound - value_at_risk > _NEGLIGIBLE_STEPS * step):
        value_at_risk[i] = quantile_within(
            portfolio, levels[i], value_at_risk[i], upper_bound[i]
        )
    stop_loss = (
        np.maximum(totals - value_at_risk[:, None], 0) @ pmf
        + excess.clip(lower=0).sum()
    )
    tail_mean = value_at_risk + np.maximum(stop_loss, 0) / (1 - levels)
    # Enforce monotonicity in the level, which rounding error can break where the tail mean is flat.
    tail_mean = np.array([tail_mean[levels <= level].max() for level in levels])
    return np.maximum(value_at_risk, 0), np.maximum(tail_mean, 0)


def _deviation_distribution(
    portfolio: pd.DataFrame, step: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total's possible deviations from its mean, in steps, and their probabilities."""
    half_width = 12 * STEPS_PER_STD_DEV + 3 * int(portfolio["bucket"].max())
    lattice_size = 2 ** (2 * half_width).bit_length()
    spectrum = np.ones(lattice_size // 2 + 1, dtype=complex)
    shift = 0.0
    residual_variance = portfolio.loc[portfolio["bucket"] == 0, "variance"].sum()
    for bucket_id, bucket in portfolio[
        (portfolio["bucket"] > 0) & (portfolio["variance"] > 0)
    ].groupby("bucket"):
        rates = bucket["qx"].to_numpy()
        lives = bucket["lives"].to_numpy()
        size_in_steps = MAX_BUCKET
        if bucket_id < MAX_BUCKET:
            bernoulli_variance = rates * (1 - rates)
            mean_size = (bucket["cover"].to_numpy() @ bernoulli_variance) / (
                lives @ bernoulli_variance
            )
            residual_variance += bucket["variance"].sum() - mean_size * mean_size * (
                lives @ bernoulli_variance
            )
            size_in_steps = mean_size / step
        rounded_mean, offsets, pmf = _death_count_distribution(rates, lives)
        shift += (rounded_mean - lives @ rates) * size_in_steps
        spectrum *= np.fft.rfft(
            _discretize_on_lattice(offsets * size_in_steps, pmf, lattice_size)
        )
    z_scores = np.linspace(-8, 8, 64 * STEPS_PER_STD_DEV + 1)
    density = np.exp(-z_scores * z_scores / 2)
    normal_pmf = _discretize_on_lattice(
        z_scores * np.sqrt(max(residual_variance, 0)) / step,
        density / density.sum(),
        lattice_size,
    )
    pmf = np.fft.fftshift(
        np.fft.irfft(spectrum * np.fft.rfft(normal_pmf), lattice_size)
    )
    return np.arange(lattice_size) - lattice_size // 2 + shift, pmf


def _death_count_distribution(
    rates: np.ndarray, lives: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the rounded mean death count, the likely offsets from it, and their probabilities."""
    rounded_mean = round(lives @ rates)
    half_width = int(10 * np.sqrt(lives @ (rates * (1 - rates)))) + 12
    offsets = np.arange(-half_width, half_width + 1)
    roots_of_unity = np.exp(-2j * np.pi * np.fft.rfftfreq(len(offsets)))
    spectrum = np.exp(lives @ np.log(1 + np.outer(rates, roots_of_unity - 1)))
    return (
        rounded_mean,
        offsets,
        np.fft.irfft(spectrum, len(offsets))[(rounded_mean + offsets) % len(offsets)],
    )


def _discretize_on_lattice(
    positions: np.ndarray, pmf: np.ndarray, lattice_size: int
) -> np.ndarray:
    """Split each mass between the two nearest points of a circular lattice, preserving the mean."""
    lower_index = np.floor(positions).astype(int)
    upper_mass = pmf * (positions - lower_index)
    return np.bincount(
        np.r_[lower_index, lower_index + 1] % lattice_size,
        np.r_[pmf - upper_mass, upper_mass],
        lattice_size,
    )
