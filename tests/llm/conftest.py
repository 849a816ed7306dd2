import random

import pytest


@pytest.fixture
def chance():
    return random.Random(3)
