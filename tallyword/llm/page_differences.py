"""Extract a page's main text by diffing it against another page that uses the same template."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import accumulate

from tallyword.llm.page_lines import HEADING_TAGS, PROSE_TAGS, Kind, Page, Region

# Checkpoint interval for the LCS table. Rows between checkpoints are recomputed when backtracking.
_ROWS_PER_STRIPE = 512


def find_lcs_indices(left: Sequence[Hashable], right: Sequence[Hashable]) -> set[int]:
    """Return the indices in `left` of a longest common subsequence (LCS) with `right`.

    Uses the bit-parallel algorithm (Hyyro, 2004): each row of the table is one integer, with a zero
    bit wherever the LCS length increases.
    """
    common = set(left) & set(right)
    indices = [idx for idx, item in enumerate(left) if item in common]
    right = [item for item in right if item in common]
    columns = defaultdict(list)
    for column, idx in enumerate(indices):
        columns[left[idx]].append(column)
    # Masks are relative to an item's first column, so a line that occurs once needs only one bit.
    masks = {
        item: sum(1 << (col - cols[0]) for col in cols)
        for item, cols in columns.items()
    }
    full_mask = (1 << len(indices)) - 1

    def compute_next_row(row: int, item: Hashable) -> int:
        matched = row & (masks[item] << columns[item][0])
        return ((row + matched) | (row - matched)) & full_mask

    rows = enumerate(accumulate(right, compute_next_row, initial=full_mask))
    checkpoints = [(start, row) for start, row in rows if start % _ROWS_PER_STRIPE == 0]
    lcs_indices, remaining_mask = set(), full_mask
    for start, first_row in reversed(checkpoints):
        items = right[start : start + _ROWS_PER_STRIPE]
        stripe = list(accumulate(items, compute_next_row, initial=first_row))
        for row, prev_row in zip(stripe[:0:-1], stripe[-2::-1], strict=True):
            increments = ~row & remaining_mask
            if increments.bit_count() > (~prev_row & remaining_mask).bit_count():
                column = increments.bit_length() - 1
                lcs_indices.add(indices[column])
                remaining_mask = (1 << column) - 1
    return lcs_indices


def find_shared_lines(page: Page, reference: Page) -> set[int] | None:
    """Return the indices of the lines that align with `reference`, or None if it is a duplicate.

    Diffing against a duplicate would remove the article along with the template. A duplicate has
    identical content, or the same title and headline and most of the same text.
    """
    shared = find_lcs_indices(
        *([line.text for line in p.lines] for p in (page, reference))
    )
    content = _find_content_lines(page)
    unique_chars = sum(
        len(page.lines[idx].text) for idx in content if idx not in shared
    )
    is_mostly_shared = 2 * unique_chars < sum(
        len(page.lines[idx].text) for idx in content
    )
    headlines = _find_headlines(page, content)
    titles_match = (
        headlines and shared.issuperset(headlines) and page.title == reference.title
    )
    is_exact_duplicate = unique_chars == 0 and len(
        _find_content_lines(reference)
    ) == len(content)
    return None if is_exact_duplicate or (titles_match and is_mostly_shared) else shared


def strip_boilerplate(page: Page, shared: set[int]) -> str:
    """Return the page's text with shared lines and page-specific boilerplate removed.

    Prose inside an element marked as an article is kept even if it is shared, because two articles
    may quote the same sentence.
    """
    in_article = _region_line_mask(
        page, (r for r in page.regions if r.kind is Kind.ARTICLE)
    )
    candidates = [
        idx
        for idx in _find_content_lines(page)
        if idx not in shared or (in_article[idx] and page.lines[idx].tag in PROSE_TAGS)
    ]
    start, stop, *_ = _find_article_region(page, candidates)
    return "\n\n".join(
        page.lines[idx].text for idx in candidates if start <= idx < stop
    )


def _find_content_lines(page: Page) -> list[int]:
    """Return the indices of the lines not flagged as boilerplate by markup or link density."""
    lines = page.lines
    cum_chars = [0, *accumulate(len(line.text) for line in lines)]
    matches_title = [
        line.tag == "h1" and page.title.startswith(line.text) for line in lines
    ]
    cum_h1 = [0, *accumulate(line.tag == "h1" for line in lines)]
    cum_titles = [0, *accumulate(matches_title)]

    def is_wrapper(start: int, stop: int, kind: Kind) -> bool:
        """Check whether an element that looks like boilerplate actually wraps the article."""
        has_main_text = (
            cum_h1[stop] > cum_h1[start]
            and 2 * (cum_chars[stop] - cum_chars[start]) > cum_chars[-1]
        )
        if kind is Kind.SUSPECT:
            return has_main_text or cum_titles[stop] > cum_titles[start]
        return has_main_text and kind is Kind.HEADER

    def build_mask(kind: Kind) -> list[bool]:
        regions = (region for region in page.regions if region.kind is kind)
        return _region_line_mask(
            page, (r for r in regions if not is_wrapper(r.start, r.stop, kind))
        )

    in_article = build_mask(Kind.ARTICLE)
    in_boilerplate = build_mask(Kind.FURNITURE)
    in_header = build_mask(Kind.HEADER)
    in_suspect = build_mask(Kind.SUSPECT)

    def is_content(idx: int) -> bool:
        _, tag, is_linked, _ = lines[idx]
        if in_boilerplate[idx] or in_suspect[idx]:
            return False
        if in_header[idx]:
            return matches_title[idx] or (in_article[idx] and tag in HEADING_TAGS)
        return not is_linked or (
            in_article[idx] and (tag == "p" or tag in HEADING_TAGS)
        )

    return list(filter(is_content, range(len(lines))))


def _find_headlines(page: Page, indices: list[int]) -> list[int]:
    """Return the indices of h1 lines, falling back to other headings that appear in the title."""
    headings = [idx for idx in indices if page.lines[idx].tag in HEADING_TAGS]
    top_level = [idx for idx in headings if page.lines[idx].tag == "h1"]
    return top_level or [idx for idx in headings if page.lines[idx].text in page.title]


def _find_article_region(page: Page, candidates: list[int]) -> Region:
    """Find the element that contains the article, to exclude unmarked comments and teasers.

    Prefer the innermost element around the headline that is marked as an article, then the
    innermost that has enough text and is not continued by a later element of the same style. The
    threshold is a third of the candidate text or the size of the largest container, whichever is
    smaller. Without a headline, use the largest marked element that meets the threshold. Fall back
    to the whole page.
    """
    headline = min(_find_headlines(page, candidates), default=None)
    body = set(candidates) - {headline}
    lines = enumerate(page.lines)
    cum_chars = [0, *accumulate(len(line.text) * (idx in body) for idx, line in lines)]
    chars_by_container: Counter[int] = Counter()
    for idx in body:
        chars_by_container[page.lines[idx].container] += len(page.lines[idx].text)
    min_chars = min(cum_chars[-1] / 3, max(chars_by_container.values(), default=0))

    def count_chars(region: Region) -> int:
        return cum_chars[region.stop] - cum_chars[region.start]

    whole_page = Region(0, len(page.lines))
    large = [region for region in page.regions if count_chars(region) >= min_chars]
    if headline is None:
        return max(
            (r for r in large if r.kind is Kind.ARTICLE),
            key=count_chars,
            default=whole_page,
        )
    last_start_by_style = {
        r.style: r.start for r in page.regions if r.style and count_chars(r)
    }
    articles = [region for region in page.regions if region.kind is Kind.ARTICLE]
    complete = [
        region
        for region in large
        if last_start_by_style.get(region.style, 0) < region.stop
    ]
    return next(
        (r for r in articles + complete if r.start <= headline < r.stop), whole_page
    )


def _region_line_mask(page: Page, regions: Iterable[Region]) -> list[bool]:
    depth_deltas = [0] * (len(page.lines) + 1)
    for start, stop, *_ in regions:
        depth_deltas[start] += 1
        depth_deltas[stop] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas)]
