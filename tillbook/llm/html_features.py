"""Leaf block features for the main text extraction model."""

from collections import Counter, defaultdict

from tillbook.llm.html_blocks import Block, BoilerplateContainer

_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the active feature names for each block, based on its ancestors, text and page context.

    The markup-based ``zone`` heuristic is only one of the features. Each enclosing boilerplate container also adds
    features describing its content, which lets the model tell an article with a misleading class from a real sidebar.
    """
    prose_chars = Counter()
    blocks_by_container = defaultdict(list)
    for block in blocks:
        if all(
            container.naming == "part" or container.cue == "form"
            for container in block.element.boxes
        ):
            prose_chars[block.element.parent] += len(block.text) - block.link_chars
        for container in block.element.boxes:
            blocks_by_container[container].append(block)
    max_prose_chars = max(max(prose_chars.values(), default=0), 1)
    h1_parents = {block.element.parent for block in blocks if block.element.tag == "h1"}
    has_main_markup = any(block.element.is_marked for block in blocks)
    has_main_zone = any(
        block.element.zone == "main" and not block.element.boxes for block in blocks
    )
    container_features = {
        container: _extract_container_features(container, members, has_main_zone)
        for container, members in blocks_by_container.items()
    }

    def featurize(block: Block) -> list[str]:
        text, link_chars, element, *_ = block
        return [
            "bias",
            f"zone={element.zone}",
            f"marked={element.is_marked},on page={has_main_markup}",
            f"tag={element.tag}",
            f"length={min(len(text).bit_length(), 10)}",
            f"links={min(3 * link_chars // len(text), 2)}",
            f"sentence={text[-1] in '.!?'}",
            f"prose={min(3 * prose_chars[element.parent] // max_prose_chars, 3)},marked={has_main_markup}",
            f"headed={element.parent in h1_parents},marked={has_main_markup}",
            *{name for names in element.lineage for name in names},
            *{
                name
                for container in element.boxes
                for name in container_features[container]
            },
        ]

    return [featurize(block) for block in blocks]


def _extract_container_features(
    container: BoilerplateContainer, blocks: list[Block], has_main_zone: bool
) -> list[str]:
    has_headline = len(blocks) > 1 and any(
        block.element.tag == "h1" for block in blocks
    )
    is_main_candidate = not has_main_zone and (
        has_headline or any(block.element.is_marked for block in blocks)
    )
    link_density_bucket = min(
        6
        * sum(block.link_chars for block in blocks)
        // sum(len(block.text) for block in blocks),
        2,
    )
    kind = "heading" if container.kind in _HEADINGS else container.kind
    suffixes = (
        "",
        f"kind={kind}",
        f"cue={container.cue}",
        f"titled={blocks[0].element.tag in _HEADINGS},links={link_density_bucket}",
    )
    return [
        f"box={container.naming},page={is_main_candidate},{suffix}"
        for suffix in suffixes
    ]
