"""Wrapper induction: infer the layout shared by a site's pages and use it to extract articles.

The DOM trees are aligned incrementally using simple tree matching (Yang, 1991). The resulting
*wrapper* is a tree of slots, each holding the corresponding elements across pages. Text that is
constant within a slot is template text. Variable slots are also discarded if they are mostly
links or are marked up as menus, adverts or comments. The article is the region where the remaining
variable text is concentrated.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from rollcall.llm.dom import HEADING_TAGS, PROSE_TAGS, Block, Element, Role

# Template text must appear in these fractions of the pages with its slot, and of all pages.
_SHARE_OF_SLOT, _SHARE_OF_SITE = 0.8, 0.3
_LANDMARK_FACTOR = 4
_SAME_LABEL, _OTHER_LABEL = 3, 1
# Same-shape siblings are merged as list items. Unlabelled containers need this many to qualify.
_MIN_UNLABELLED_ITEMS = 8
# Larger alignments are split to save memory; the result is still optimal.
_MAX_ALIGNMENT_TABLE_SIZE = 4096

Pairs = list[tuple[int, int]]


class Slot:
    """Corresponding elements across pages. Repeated siblings, such as paragraphs, share a slot."""

    def __init__(self, element: Element, page_id: int):
        self.kind = (element.tag, element.role)
        self.label = element.label
        self.elements = [(page_id, element)]
        self.children: list[Slot] = []
        slots = [Slot(child, page_id) for child in element.children]
        shape_counts = Counter(slot.shape for slot in slots) if slots else {}
        list_slots = {}
        for child, slot in zip(element.children, slots, strict=True):
            if slot.shape in list_slots:
                list_slots[slot.shape].absorb(slot, {})
                continue
            self.children.append(slot)
            is_unlabelled = child.tag in ("div", "td") and not child.label
            if not is_unlabelled or shape_counts[slot.shape] >= _MIN_UNLABELLED_ITEMS:
                list_slots[slot.shape] = slot
        self.shape = self._shape()

    def absorb(self, other: "Slot", cache: dict) -> None:
        """Merge `other` into this tree, recursing into matched children and inserting the rest."""
        self.elements += other.elements
        if self.shape == other.shape:
            for left, right in zip(self.children, other.children, strict=True):
                left.absorb(right, cache)
            return
        merged, left_start, right_start = [], 0, 0
        for left, right in align(self.children, other.children, cache)[1]:
            self.children[left].absorb(other.children[right], cache)
            merged += (
                other.children[right_start:right] + self.children[left_start : left + 1]
            )
            left_start, right_start = left + 1, right + 1
        self.children = (
            merged + self.children[left_start:] + other.children[right_start:]
        )
        self.shape = self._shape()

    def _shape(self) -> int:
        return hash((self.kind, self.label, *[child.shape for child in self.children]))


def match(left: Slot, right: Slot, cache: dict) -> int:
    """Score the best top-down matching of two trees. Nodes with equal labels count triple."""
    if left.kind != right.kind:
        return 0
    if (left.shape, right.shape) not in cache:
        children_score = align(left.children, right.children, cache)[0]
        node_score = _SAME_LABEL if left.label == right.label else _OTHER_LABEL
        cache[left.shape, right.shape] = children_score + node_score
    return cache[left.shape, right.shape]


def align(
    left: Sequence[Slot], right: Sequence[Slot], cache: dict
) -> tuple[int, Pairs]:
    """Return the score and index pairs of the best order-preserving alignment of sibling lists."""
    if len(left) > 1 and len(left) * len(right) > _MAX_ALIGNMENT_TABLE_SIZE:
        # Halve `left` and split `right` at a point on an optimal alignment (Hirschberg, 1975).
        a = len(left) // 2
        forward_scores = _prefix_weights(left[:a], right)
        backward_scores = _prefix_weights(left[a:][::-1], right[::-1])
        b = int(np.argmax(forward_scores + backward_scores[::-1]))
        head = align(left[:a], right[:b], cache)
        tail = align(left[a:], right[b:], cache)
        return head[0] + tail[0], head[1] + [(i + a, j + b) for i, j in tail[1]]

    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_slot in enumerate(left):
        for j, right_slot in enumerate(right):
            match_score = scores[i][j] + match(left_slot, right_slot, cache)
            scores[i + 1][j + 1] = max(scores[i][j + 1], scores[i + 1][j], match_score)
    pairs, i, j = [], len(left), len(right)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return scores[-1][-1], pairs[::-1]


def _prefix_weights(left: Sequence[Slot], right: Sequence[Slot]) -> np.ndarray:
    """Return the best alignment score of `left` against each prefix of `right`."""
    # Siblings that differ only in their own label have the same child score, so compute it once.
    shapes: dict[tuple, int] = {}
    labels: dict[str, int] = {}
    shape_ids, label_ids = np.empty((2, len(right)), np.int64)
    for j, slot in enumerate(right):
        shape_ids[j] = shapes.setdefault(
            (slot.kind, *(child.shape for child in slot.children)), j
        )
        label_ids[j] = labels.setdefault(slot.label, j)

    scores = np.zeros(len(right) + 1, np.int64)
    for left_slot in left:
        weights = np.zeros(len(right), np.int64)
        cache = {}
        for j in shapes.values():
            if left_slot.kind == right[j].kind:
                weights[j] = (
                    align(left_slot.children, right[j].children, cache)[0]
                    + _OTHER_LABEL
                )
        weights = weights[shape_ids]
        same_label = (weights > 0) & (label_ids == labels.get(left_slot.label, -1))
        weights[same_label] += _SAME_LABEL - _OTHER_LABEL
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weights)
        )
    return scores


@dataclass(slots=True)
class _SlotStats:
    """Slot statistics aggregated over all pages. Text sizes are mean characters per element."""

    template: set[str]
    varying: float = 0.0
    linked: float = 0.0
    weight: float = 0.0
    repeats: float = 1.0
    has_landmark: bool = False
    discarded: bool = False

    @property
    def pull(self) -> float:
        """Content score used to locate the article, boosted if the slot contains a landmark."""
        return (
            (self.weight + 1) * _LANDMARK_FACTOR if self.has_landmark else self.weight
        )


class Wrapper:
    """Layout shared by a set of pages. A single page works, but yields no template text."""

    def __init__(self, pages: Sequence[Element]):
        # Duplicate articles share a page id so that their text isn't mistaken for template text.
        page_ids: dict[tuple, int] = {}
        root, *others = (
            Slot(p, page_ids.setdefault(_page_dedup_key(p), len(page_ids)))
            for p in pages
        )
        cache: dict = {}
        for other in others:
            root.absorb(other, cache)
        self._stories = len(page_ids)
        self._findings: dict[Element, _SlotStats] = {}
        self._judge(root)

    def article(self, page: Element) -> tuple[str, str]:
        """Return the main text of one of the input pages and the path of its containing element."""
        path, preface = [page], []
        while child := self._narrower(path[-1]):
            siblings = self._kept_children(path[-1])
            preceding = siblings[: siblings.index(child)]
            # The headline and the elements following it may sit just outside the article body.
            headline_idx = [
                i for i, sibling in enumerate(preceding) if self._has_headline(sibling)
            ]
            preface = preceding[headline_idx[-1] :] if headline_idx else preface
            path.append(child)
        parts = [path[-1]] if self._has_headline(path[-1]) else [*preface, path[-1]]
        blocks = sorted(block for part in parts for block in self._content(part))
        selectors = (
            ".".join([element.tag, *element.label.split()]) for element in path
        )
        return "\n".join(block.text for block in blocks), " > ".join(selectors)

    def _judge(self, slot: Slot) -> _SlotStats:
        (tag, role), count = slot.kind, len(slot.elements)
        stats = _SlotStats(
            self._constant_texts(slot), has_landmark=role is Role.LANDMARK
        )
        for _, element in slot.elements:
            self._findings[element] = stats
            for block in element.blocks:
                if block.text not in stats.template:
                    stats.varying += len(block.text) / count
                    stats.linked += block.linked / count
        stats.weight = stats.varying - stats.linked

        for child in slot.children:
            child_stats = self._judge(child)
            fanout = len(child.elements) / count
            child_stats.repeats = max(fanout, 1)
            if not child_stats.discarded:
                # Weight a list of composite records, such as comments or teasers, as one record.
                is_record = len(child.children) > 1 and child.kind[0] not in (
                    "section",
                    "tr",
                )
                stats.weight += child_stats.weight * (
                    min(fanout, 1) if is_record else fanout
                )
                stats.varying += child_stats.varying * fanout
                stats.linked += child_stats.linked * fanout
                stats.has_landmark |= child_stats.has_landmark
        is_text = tag in HEADING_TAGS or (tag in ("p", "li", "td") and not slot.label)
        is_menu = stats.linked > stats.varying / 2 and not (
            is_text or stats.has_landmark
        )
        if role is Role.HEADER:
            stats.weight, is_menu = 0.0, False
        stats.discarded = role is Role.FURNITURE or is_menu
        return stats

    def _constant_texts(self, slot: Slot) -> set[str]:
        pages_by_text = defaultdict(set)
        for page_id, element in slot.elements:
            for block in element.blocks:
                pages_by_text[block.text].add(page_id)
        # Two articles can legitimately share a paragraph, so require three pages for prose.
        is_prose = (
            slot.kind[0] in PROSE_TAGS and not slot.label and len(pages_by_text) > 1
        )
        min_pages = max(
            3 if is_prose else 2,
            _SHARE_OF_SLOT * len({page_id for page_id, _ in slot.elements}),
            _SHARE_OF_SITE * self._stories,
        )
        template = {
            text for text, pages in pages_by_text.items() if len(pages) >= min_pages
        }
        if is_prose and template:
            # If most but not all of the text repeats, the pages are versions of the same article.
            sizes = {
                text: len(text) * len(pages) for text, pages in pages_by_text.items()
            }
            if (
                sum(sizes.values()) / 2
                < sum(map(sizes.get, template))
                < sum(sizes.values())
            ):
                return set()
        return template

    def _kept_children(self, element: Element) -> list[Element]:
        return [
            child for child in element.children if not self._findings[child].discarded
        ]

    def _narrower(self, region: Element) -> Element | None:
        """Return the child containing the article, or None if `region` is the article itself."""
        weights = {
            child: self._findings[child].pull for child in self._kept_children(region)
        }
        if region.tag == "article" or not any(weights.values()):
            return None
        best = max(weights, key=weights.get)
        stats = self._findings[best]
        template = self._findings[region].template
        direct_chars = sum(
            len(block.text) for block in region.blocks if block.text not in template
        )
        prose = direct_chars + sum(
            weight for child, weight in weights.items() if child.tag == "p"
        )
        if (
            best.tag in PROSE_TAGS
            or weights[best] <= (direct_chars + sum(weights.values())) / 2
        ):
            return None
        if stats.has_landmark:
            return best
        num_sections = sum(child.tag == best.tag == "section" for child in weights)
        return (
            None
            if max(stats.repeats, num_sections) > 1 or prose > weights[best] / 10
            else best
        )

    def _has_headline(self, element: Element) -> bool:
        return any(
            block.text not in self._findings[node].template
            for node in element.walk()
            if node.tag == "h1"
            for block in node.blocks
        )

    def _content(self, element: Element, in_header: bool = False) -> Iterator[Block]:
        """Yield the non-template blocks under `element`, keeping only headings within headers."""
        in_header |= element.role is Role.HEADER
        if not in_header or element.tag in HEADING_TAGS:
            template = self._findings[element].template
            yield from (block for block in element.blocks if block.text not in template)
        for child in self._kept_children(element):
            yield from self._content(child, in_header)


def _page_dedup_key(page: Element) -> tuple[str, ...]:
    """Return a page's deduplication key: the article headline, falling back to all its text."""
    landmark = next(
        (element for element in page.walk() if element.role is Role.LANDMARK), None
    )
    headlines = (
        [element for element in landmark.walk() if element.tag == "h1"]
        if landmark
        else []
    )
    return tuple(
        block.text for element in headlines or page.walk() for block in element.blocks
    )
