"""Infer a site's page template from equivalence classes of tokens.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens are
start tags, end tags and text blocks, identified by their role (their DOM path). Tokens generated by
the same template fragment occur equally often on each page, so tokens with the same occurrence
vector form an equivalence class. A class is valid if its tokens always appear in the same order and
it nests within the gaps of the other classes. Text not covered by a valid class is slot content.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import cycle
from operator import eq
from typing import NamedTuple

from martwright.llm.html_blocks import Node

# Minimum support for a class, in pages. Text whose parent element is outside the class, such as one
# of several repeated paragraphs, needs higher support to count as template text.
MIN_PAGES = 3
MIN_PAGES_FOR_LOOSE_TEXT = 8

Page = Sequence[Node]
# (role, is_end_tag)
Token = tuple[int, bool]


class Template(NamedTuple):
    """Template nodes grouped by role, and a mapping from every other text block to its slot."""

    roles: list[list[Node]]
    slots: dict[Node, Hashable]


class _EquivalenceClass(NamedTuple):
    support: int
    roles: list[int]


def infer_template(pages: Sequence[Page], with_text: bool = True) -> Template:
    """Infer the template shared by the given pages.

    With too few pages, the template is empty and each element's text gets its own slot.
    """
    roles = _group_nodes_by_role(pages)
    role_by_node = {node: role for role, nodes in enumerate(roles) for node in nodes}
    streams = [list(_tokens(page, role_by_node)) for page in pages]
    classes = _find_equivalence_classes(pages, roles, role_by_node, with_text)
    token_orders = _find_consistent_orders(classes, streams)
    while True:
        slots, conflicts = _assign_slots(token_orders, streams, role_by_node)
        if not conflicts:
            template_roles = [
                roles[role]
                for class_id in token_orders
                for role in classes[class_id].roles
            ]
            return Template(template_roles, slots)
        for pair in conflicts:
            weaker_id = min(
                pair, key=lambda i: (classes[i].support, len(classes[i].roles), i)
            )
            token_orders.pop(weaker_id, None)


def _group_nodes_by_role(pages: Sequence[Page]) -> list[list[Node]]:
    """Group nodes by DOM path, splitting matching siblings by position if their count is fixed."""
    roles = [[page[0] for page in pages]]
    for parents in roles:
        children_by_signature = defaultdict(lambda: defaultdict(list))
        for parent in parents:
            for child in parent.children:
                children_by_signature[child.tag, child.label][parent].append(child)
        for by_parent in children_by_signature.values():
            siblings = list(by_parent.values())
            if len(siblings) == len(parents) and len(set(map(len, siblings))) == 1:
                roles.extend(map(list, zip(*siblings)))
            else:
                roles.append([node for nodes in siblings for node in nodes])
    return roles


def _tokens(page: Page, role_by_node: dict[Node, int]) -> Iterator[tuple[Token, Node]]:
    stack = []
    for node in page:
        while stack and stack[-1] is not node.parent:
            closed_node = stack.pop()
            yield (role_by_node[closed_node], True), closed_node
        yield (role_by_node[node], False), node
        if node.tag:
            stack.append(node)
    for closed_node in reversed(stack):
        yield (role_by_node[closed_node], True), closed_node


def _find_equivalence_classes(
    pages: Sequence[Page],
    roles: list[list[Node]],
    role_by_node: dict[Node, int],
    with_text: bool,
) -> list[_EquivalenceClass]:
    """Find the equivalence classes that meet the minimum support and contain at least one tag.

    Text-only classes are skipped: shared text alone, such as a quotation, is not template text.
    """
    page_idx_by_node = {node: i for i, page in enumerate(pages) for node in page}
    roles_by_vector = defaultdict(list)
    for role, nodes in enumerate(roles):
        if len(nodes) >= MIN_PAGES:
            roles_by_vector[tuple(page_idx_by_node[node] for node in nodes)].append(
                role
            )
    classes = []
    for vector, members in roles_by_vector.items():
        support, tag_roles = len(set(vector)), {
            role for role in members if roles[role][0].tag
        }
        if support < MIN_PAGES or not tag_roles:
            continue
        if not with_text or 2 * support < len(pages):
            members = sorted(tag_roles)
        elif support < MIN_PAGES_FOR_LOOSE_TEXT:
            members = [
                r
                for r in members
                if r in tag_roles or role_by_node[roles[r][0].parent] in tag_roles
            ]
        classes.append(_EquivalenceClass(support, members))
    return classes


def _find_consistent_orders(
    classes: list[_EquivalenceClass], streams: list[list]
) -> dict[int, list[Token]]:
    """Return the token order of each class whose tokens always appear in the same order."""
    class_by_role = {
        role: i for i, eq_class in enumerate(classes) for role in eq_class.roles
    }
    tokens_by_class = defaultdict(list)
    for stream in streams:
        for token, _ in stream:
            if token[0] in class_by_role:
                tokens_by_class[class_by_role[token[0]]].append(token)
    token_orders = {
        i: list(dict.fromkeys(tokens)) for i, tokens in tokens_by_class.items()
    }
    return {
        i: order
        for i, order in token_orders.items()
        if all(map(eq, tokens_by_class[i], cycle(order)))
    }


def _assign_slots(
    token_orders: dict[int, list[Token]],
    streams: list[list],
    role_by_node: dict[Node, int],
) -> tuple[dict[Node, Hashable], set[tuple[int, int]]]:
    """Return the slot of each non-template text block, and the class pairs that violate nesting.

    A gap in the template is identified by the preceding token and the gap enclosing its class.
    """
    token_positions = {
        token: (i, pos)
        for i, order in token_orders.items()
        for pos, token in enumerate(order)
    }
    gap_ids, slots, conflicts = {}, {}, set()
    for stream in streams:
        stack, gap = [], None
        for token, node in stream:
            if token not in token_positions:
                if not node.tag:
                    slots[node] = gap, role_by_node[node.parent]
                continue
            class_id, position = token_positions[token]
            if position == 0:
                stack.append((class_id, gap))
            open_class_id, outer_gap = stack[-1]
            if open_class_id != class_id:
                conflicts.add((open_class_id, class_id))
                break
            if position == len(token_orders[class_id]) - 1:
                gap = stack.pop()[1]
            else:
                gap = gap_ids.setdefault((outer_gap, token), len(gap_ids))
    return slots, conflicts
