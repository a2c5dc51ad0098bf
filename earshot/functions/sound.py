"""Executor-side spectral and onset feature extraction for a single audio clip."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Frame length and hop length, in seconds.
FRAME, HOP = 2048 / 22050, 512 / 22050
MEL_BANDS, PITCH_CLASSES = 50, 12

_HIGHEST_HERTZ, _LOWEST_NOTE_HERTZ = 8000, 50
# Approximate power floor for onset detection, as a fraction of the loudest band's power.
_AUDIBLE_SHARE = 1e-3


def _hz_to_mel(freqs: np.ndarray | float) -> np.ndarray:
    """Convert Hz to the mel scale, linear below 1,000 Hz and logarithmic above (Slaney, 1998)."""
    return np.where(
        freqs < 1000,
        3 * freqs / 200,
        15 + 27 * np.log(np.maximum(freqs, 1000) / 1000) / np.log(6.4),
    )


def compute_spectra(pcm: bytes, sample_rate: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-frame mel band power and chroma (spectral peak power per pitch class, from C) for 16-bit PCM."""
    samples = np.frombuffer(pcm, "<i2") / np.float32(2**15)
    win_len = int(sample_rate * FRAME)
    centres = np.arange(0, len(samples), sample_rate * HOP).astype(int)
    n_fft = 1 << (3 * win_len // 2).bit_length()
    frames = sliding_window_view(
        np.pad(samples, (win_len // 2, win_len - win_len // 2)), win_len
    )[centres]
    power = np.square(
        np.abs(np.fft.rfft(frames * np.hanning(win_len).astype("f4"), n_fft))
    )
    freqs = np.fft.rfftfreq(n_fft, 1 / sample_rate)[:, None]
    in_band = np.floor(
        MEL_BANDS * _hz_to_mel(freqs) / _hz_to_mel(_HIGHEST_HERTZ)
    ) == np.arange(MEL_BANDS)
    # 440 Hz is an A, nine semitones above C.
    semitones = np.round(PITCH_CLASSES * np.log2(np.maximum(freqs, 1) / 440)) + 9
    in_class = (semitones % PITCH_CLASSES == np.arange(PITCH_CLASSES)) & (
        freqs > _LOWEST_NOTE_HERTZ
    )
    peaks = power[:, 1:-1] * (
        (power[:, 1:-1] > power[:, :-2]) & (power[:, 1:-1] >= power[:, 2:])
    )
    return power @ in_band.astype("f4"), peaks @ in_class[1:-1].astype("f4")


def onset_strength(bands: np.ndarray) -> np.ndarray:
    """Compute per-frame onset strength as positive spectral flux, independent of the recording level."""
    log_power = np.log1p(bands / (bands.max() or 1) / _AUDIBLE_SHARE)
    flux = np.maximum(np.diff(log_power, axis=0, prepend=log_power[:1]), 0).sum(axis=1)
    # Zero the trailing frames, where truncating the audio causes a spurious onset.
    flux[-round(FRAME / HOP / 2) :] = 0
    return flux


def onset_lag_products(onsets: np.ndarray, n_lags: int) -> np.ndarray:
    """Compute ``onsets[t] * onsets[t + lag]`` for each frame t and each lag in [0, ``n_lags``)."""
    return onsets[:, None] * sliding_window_view(
        np.pad(onsets, (0, n_lags - 1)), n_lags
    )
