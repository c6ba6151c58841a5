"""Every licence rule finds the texts that its pattern describes."""

import itertools
import random
from re import _constants as op
from re import _parser

import pytest

from topiclab.llm import license_scan
from topiclab.llm.license_rules import SECTIONS


def samples(parsed):
    """All texts that a parsed pattern matches, with free gaps left empty."""
    parts = []
    for kind, value in parsed:
        if kind is op.LITERAL:
            parts.append([chr(value)])
        elif kind is op.IN:
            parts.append([chr(c) for k, v in value for c in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))])
        elif kind is op.BRANCH:
            parts.append([text for branch in value[1] for text in samples(branch)])
        elif kind is op.SUBPATTERN:
            parts.append(samples(value[3]))
        else:
            assert kind is op.MAX_REPEAT and value[0] == 0
            parts.append([""] if value[2][0][0] is op.ANY else ["", *samples(value[2])])
    return ["".join(text) for text in itertools.product(*parts)]


def test_every_rule_finds_all_its_wordings():
    missed = []
    for line in "".join(section for section, _ in SECTIONS).split("\n"):
        if line:
            label, keyword, pattern = line.split(" | ", 2)
            missed += [(label, keyword, text) for text in samples(_parser.parse(pattern)) if keyword not in text.split() or not license_scan.scan(text)["found"]]
    assert missed == []


@pytest.mark.parametrize("text, label", [
    ("To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to this work.", "cc0-1.0"),
    ("Unauthorized copying of this file, via any medium, is strictly prohibited.", "proprietary"),
    ("Creative Commons Attribution-Non-Commercial", "cc-by-nc"),
    ("Creative Commons Attribution-Non-Commercial-Share-Alike", "cc-by-nc-sa"),
    ("under the FreeBSD license", "bsd-2-clause"),
    ("GPL v2", "gpl-2.0"), ("GPL v. 3", "gpl-3.0"), ("GPL version 2", "gpl-2.0"), ("GPL-3.0", "gpl-3.0"),
    ("LGPL v2.1", "lgpl-2.1"), ("LGPLv2.1", "lgpl-2.1"), ("LGPL v3", "lgpl-3.0"),
    ("GNU Lesser General Public License v2.1", "lgpl-2.1"), ("Mozilla Public License v2.0", "mpl-2.0"), ("Eclipse Public License v1.0", "epl-1.0"),
])
def test_usual_notices(text, label):
    assert [found["label"] for found in license_scan.scan(text)["found"]] == [label]


def test_spans_equal_comparing_all():
    """A span is covered if any kept one contains it, whatever the order they come in."""
    rng = random.Random(7)
    for _ in range(300):
        spans, kept = license_scan.Spans(), []
        for _ in range(40):
            start = rng.randrange(30)
            end = start + rng.randrange(1, 12)
            covered = any(a <= start and end <= b for a, b in kept)
            assert spans.covers(start, end) == covered
            if not covered:
                spans.add(start, end)
                kept.append((start, end))
