import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hingeline.llm.suffixes import lyndon_groups, suffix_order


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.lists(st.integers(0, 1), max_size=60), st.lists(st.integers(-3, 300), max_size=40), st.lists(st.sampled_from([0, 5]), max_size=5).map(lambda x: x * 20)))
def test_order_equals_plain_sorting(symbols):
    assert suffix_order(np.array(symbols, np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_groups_hold_suffixes_with_the_same_lyndon_prefix():
    text = "banana$"
    group, smaller, rank = lyndon_groups(np.frombuffer(text.encode(), np.uint8))
    prefixes = ["b", "an", "n", "an", "n", "a", "$"]
    assert [[g == h for h in group[:-1]] for g in group[:-1]] == [[p == q for q in prefixes] for p in prefixes]
    assert [rank[g] for g in group[:-1]] == [5, 3, 6, 3, 6, 2, 1]
    assert smaller[:-1] == [-1, -1, 1, -1, 3, -1, -1]
