"""Extract markup, text and position features for each node of a page."""

from collections import Counter
from collections.abc import Sequence

from tallywatch.llm.html.dom import HEADING_TAGS, TEXT_TAG, Node
from tallywatch.llm.html.hints import get_boilerplate_hint

_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
# Elements that count as part of the surrounding prose rather than as separate containers.
_PROSE_TAGS = HEADING_TAGS | {TEXT_TAG, *"blockquote dd dl dt li ol p pre ul".split()}
# Multiplier applied to a text node's weight for each ancestor with a boilerplate hint.
_BOILERPLATE_WEIGHT = 0.05
# A story below this length may be just a site name and tagline. If the story is longer, text
# outside it is down-weighted.
_SHORT_STORY, _OUTSIDE_WEIGHT = 150, 0.2


class PageLayout:
    """Subtree totals and the landmark nodes used to compute position features.

    Attributes:
        title: index of the text node of the most likely headline, if any.
        core: index of the container with the most prose that does not look like boilerplate.
        story: index of the smallest element containing the title and subsequent such prose.
    """

    def __init__(self, nodes: Sequence[Node]) -> None:
        self.nodes = nodes
        self.hints = [
            None if node.text else get_boilerplate_hint(node.tag, *node.names)
            for node in nodes
        ]
        self.chars = [len(node.text) for node in nodes]
        self.link_chars = [node.link_chars for node in nodes]
        self.blocks = [int(node.tag == TEXT_TAG) for node in nodes]
        self.last = list(range(len(nodes)))
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            self.chars[parent] += self.chars[index]
            self.link_chars[parent] += self.link_chars[index]
            self.blocks[parent] += self.blocks[index]
            self.last[parent] = max(self.last[parent], self.last[index])

        self._trust = [1.0] * len(nodes)
        for index, node in enumerate(nodes[1:], 1):
            multiplier = _BOILERPLATE_WEIGHT if self.hints[index] else 1
            self._trust[index] = self._trust[node.parent] * multiplier
        titles = [
            title for title in map(self._find_title, ("h1", "h2")) if title is not None
        ]
        candidates = [(title, self._find_story(title)) for title in titles]
        best = max(
            candidates, key=lambda pair: self._is_long(pair[1]), default=(None, None)
        )
        self.title, self.story = best
        self.core = self._find_core()

    def place(self, index: int, landmark: int | None) -> str:
        """Return a node's position relative to the landmark node."""
        if landmark is None:
            return "none"
        if index < landmark:
            return "around" if self.last[index] >= landmark else "before"
        return (
            "at"
            if index == landmark
            else "in" if index <= self.last[landmark] else "after"
        )

    def _weight(self, index: int) -> float:
        node = self.nodes[index]
        return (len(node.text) - node.link_chars) * self._trust[index]

    def _is_long(self, story: int | None) -> bool:
        subtree = () if story is None else range(story, self.last[story] + 1)
        return sum(map(self._weight, subtree)) > _SHORT_STORY * max(
            self._text_trust(), default=1
        )

    def _text_trust(self) -> list[float]:
        return [trust for node, trust in zip(self.nodes, self._trust) if node.text]

    def _find_title(self, tag: str) -> int | None:
        """Find the ``tag`` heading whose section has the highest total text weight."""
        section_weights, heading = Counter(), None
        for index, node in enumerate(self.nodes):
            if node.text and self.nodes[node.parent].tag == tag:
                heading = index
            if heading is not None:
                section_weights[heading] += self._weight(index)
        return max(section_weights, key=section_weights.get, default=None)

    def _find_story(self, title: int) -> int:
        following = range(title + 1, len(self.nodes))
        threshold = min(max(map(self._weight, following), default=0), 40) / 2
        body_start = next(
            (index for index in following if self._weight(index) > threshold), title
        )
        story = self.nodes[title].parent
        while self.last[story] < body_start:
            story = self.nodes[story].parent
        return story

    def _find_core(self) -> int:
        containers = [0] * len(self.nodes)
        totals = Counter({0: 0})
        outside_weight = _OUTSIDE_WEIGHT if self._is_long(self.story) else 1
        for index, node in enumerate(self.nodes[1:], 1):
            is_prose = (
                node.tag in _PROSE_TAGS or node.tag == "div" and self.blocks[index] == 1
            )
            containers[index] = containers[node.parent] if is_prose else index
            if node.text:
                multiplier = (
                    1 if self.place(index, self.story) == "in" else outside_weight
                )
                totals[containers[index]] += multiplier * self._weight(index)
        return totals.most_common(1)[0][0]


def extract_node_features(nodes: Sequence[Node]) -> list[list[str]]:
    """Return the names of the active features for each node."""
    page = PageLayout(nodes)
    signatures = [
        (node.parent, node.tag, node.names, n > 1)
        for node, n in zip(nodes, page.blocks)
    ]
    chars_by_signature: Counter[tuple] = Counter()
    for signature, chars in zip(signatures, page.chars):
        chars_by_signature[signature] += chars
    has_article = any(node.tag in ("article", "main") for node in nodes)
    regions, node_features = [], []
    for index, node in enumerate(nodes):
        is_content_tag = node.tag in ("article", "main")
        parent_region = (
            regions[node.parent] if index else "outside" if has_article else "none"
        )
        regions.append(node.tag if is_content_tag else parent_region)

        chars = page.chars[index]
        kind = "text" if node.text else "element"
        link_bucket = 4 * page.link_chars[index] // max(chars, 1)
        core = page.place(index, page.core)
        story = page.place(index, page.story)
        zone = f"{core}/{story}"
        size_bucket = min(chars.bit_length(), 9)
        features = [
            f"{kind} zone={zone}",
            f"{kind} links={link_bucket} size={size_bucket}",
        ]
        if not node.text:
            title = page.place(index, page.title)
            hint = page.hints[index]
            signature_chars = chars_by_signature[signatures[index]]
            share_bucket = (
                3
                * signature_chars
                // max(page.chars[node.parent] if index else chars, 1)
            )
            category = (
                "running"
                if node.tag in _PROSE_TAGS
                else "named" if node.names else "plain"
            )
            features += [
                f"tag={node.tag}",
                f"{category} zone={zone} title={title}",
                f"{category} usual={share_bucket} core={core} blocks={min(page.blocks[index], 2)}",
                f"{category} links={link_bucket}",
                f"region={parent_region} story={story}",
            ]
            if hint:
                containment = f"{core in ('at', 'around')}/{title == 'around'}"
                features += [
                    f"hint={hint} holds={containment}",
                    f"hinted holds={containment}",
                ]
            elif is_content_tag or not _CONTENT_WORDS.isdisjoint(node.names):
                features.append(f"content zone={zone}")
            features += [f"name={name}" for name in node.names]
        node_features.append(features)
    return node_features
