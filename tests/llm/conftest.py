import random

import pytest

from tests.llm.corpora import LOW_LIMITS_CONF


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(params=["roomy", "crowded"])
def either_limits(request, with_settings):
    """Run a test with the default limits and with limits low enough for small inputs to exceed."""
    with_settings(LOW_LIMITS_CONF if request.param == "crowded" else {})
