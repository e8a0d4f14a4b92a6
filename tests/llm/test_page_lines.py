"""Line alignment equals a plain table of lengths, and boxes inside articles go by their names."""

from __future__ import annotations

import random

from metricwatch.llm import pages


def longest(a, b):
    before = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for n, y in enumerate(b):
            row.append(before[n] + 1 if x == y else max(row[n], before[n + 1]))
        before = row
    return before[-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = ([rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randrange(14))] for _ in range(2))
        found = [a[n] for n in sorted(pages.common_lines(a, b))]
        left = iter(b)
        assert all(line in left for line in found) and len(found) == longest(a, b), (a, b, found)


def test_very_many_equal_lines_are_aligned():
    a, b = ["other", *["same"] * 10000], ["same"] * 10000
    assert pages.common_lines(a, b) == set(range(1, 10001))


def test_comments_and_boxes_inside_an_article_go():
    page = ('<article><p>Text</p><section id="user-comments"><p>Nice</p></section><ol class="comment-list"><li>Me too</ol>'
            '<div class="related-posts"><p>More</p></div><div class="newsletter-signup">Join</div>'
            '<div class="related-work">Earlier</div><h3 class="comments">On comments</h3></article>')
    assert pages.main_text(pages.lines_of(page), []) == "Text\nEarlier\nOn comments"
