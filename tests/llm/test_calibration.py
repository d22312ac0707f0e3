"""Scores are as high as the labels are frequent, unless both labels are to count alike."""

import numpy as np
import pytest

from staylens.llm.labelled import Calibration


def test_mean_score_follows_the_labels():
    rng = np.random.default_rng(3)
    labels = (rng.random(4000) < 0.8).astype(float)
    measures = (labels + rng.normal(0, 1, 4000))[:, None]
    assert Calibration.fit(measures, labels, balanced=False)(measures).mean() == pytest.approx(labels.mean(), abs=0.01)
    balanced = Calibration.fit(measures, labels, balanced=True)(measures)
    assert (balanced[labels == 1].mean() + balanced[labels == 0].mean()) / 2 == pytest.approx(0.5, abs=0.01)
