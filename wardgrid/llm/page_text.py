"""Main text of web pages, chosen by the text and punctuation ratios of tag paths.

Blocks of text that share a path of tags from the root are weighed together:
article text is long and full of punctuation for each node of its path, menus
and notices are not.  The best paths name the element that holds the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from math import exp, sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import map_batches

# A comment, a declaration, or a tag whose quoted attribute values may hold ">".
# A tag that the end of the page cuts off counts as a tag.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol menu dl table select".split())
# Elements that never belong to an article, by tag and by words of class, id or role.
BESIDE_TAGS = frozenset("head nav footer aside form button select menu dialog object svg canvas audio video map".split()) | RAW
BESIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent dialog disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo promoted promotion related replies respond search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Of these, the names of elements that have texts of their own, which may be longer than the article.
OWN_TEXTS = frozenset(
    "ad ads adsense advert adverts advertisement advertising comment comments disqus promo promoted promotion related "
    "replies respond sponsor sponsored".split())
# Words that add nothing to a name: "related-posts" is like "related", but "related-work" is the title of a section.
GENERIC = frozenset(
    "area article articles bar block bottom box button buttons container content entry form group inner item items left link links list main "
    "outer page pages post posts primary right secondary section site slot stories story text thread title top unit wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# "has-sidebar" and "no-banner" tell what a page has, not what the element is.
LAYOUT = frozenset("has no with without".split())
# Parts of an article, however much of its text they hold.
PARTS = frozenset("blockquote dd dl dt figure li ol p pre ul".split())
PUNCTUATION = re.compile(r"[^\w\s]")
SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    """A run of text and where it stands: its path, the outermost ``article`` and ``main`` element and the innermost named one."""

    path: int
    text: str
    article: int
    main: int
    named: int


class Name(NamedTuple):
    """An element whose class, id or role names something beside an article.

    ``outer`` is the named element around it and ``path`` the path to it.
    ``own`` marks names of elements with texts of their own, ``titled`` ids that
    may come from a section's title.
    """

    outer: int
    path: int
    word: str
    own: bool
    titled: bool


class Paths:
    """Numbered tag paths from the root, each stored as its last tag and the path above; 0 is the root."""

    def __init__(self) -> None:
        self.above, self.tag, self.first = [0], [""], [{"article": 0, "main": 0}]
        self._known: dict[tuple[int, str], int] = {}

    def below(self, path: int, tag: str) -> int:
        found = self._known.setdefault((path, tag), len(self.tag))
        if found == len(self.tag):
            self.above.append(path)
            self.tag.append(tag)
            first = self.first[path]
            self.first.append(first | {tag: found} if not first.get(tag, 1) else first)
        return found

    def chain(self, path: int) -> list[int]:
        """``path`` and all above it, from the root on."""
        out = [path]
        while path:
            path = self.above[path]
            out.append(path)
        return out[::-1]

    def shared(self, holder: int) -> list[int]:
        """For each path, how many tags it shares with ``holder``."""
        depth = {p: k for k, p in enumerate(self.chain(holder))}
        out: list[int] = []
        for path, above in enumerate(self.above):
            out.append(depth[path] if path in depth else out[above])
        return out


def _words(name: str) -> list[str]:
    return [w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w]


def _name_beside(tag: str, attributes: str) -> tuple[str, bool, bool] | None:
    """The class, id or role that names something beside an article, and whether it is ``own`` and ``titled``.

    Headings and inline elements are part of the text whatever their names.
    """
    if tag in ("html", "body", "article", "main") or tag in HEADINGS or tag in INLINE or "=" not in attributes:
        return None
    best = None
    for kind, value in ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").split():
            words = _words(name)
            if BESIDE_NAMES.isdisjoint(words) or not LAYOUT.isdisjoint(words):
                continue
            plain = all(w in BESIDE_NAMES or w in GENERIC for w in words)
            if plain and not OWN_TEXTS.isdisjoint(words):
                return name, True, False
            best = best or (name, False, kind.lower() == "id" and not plain)
    return best


class Page(NamedTuple):
    blocks: list[Block]
    paths: Paths
    names: list[Name]


def parse(html: str) -> Page:
    """The blocks of text outside elements whose tags never belong to an article, in page order.

    Takes time in proportion to the page, however deep its elements are nested.
    """
    found: list[Block] = []
    paths, names = Paths(), [Name(0, 0, "", False, False)]
    # Open elements: tag, whether it stands beside the article, path, outermost article and main, innermost name.
    stack: list[tuple[str, bool, int, int, int, int]] = [("", False, 0, 0, 0, 0)]
    open_: dict[str, int] = defaultdict(int)
    parts: list[str] = []
    at, size = 0, len(html)

    def flush() -> None:
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            _, _, path, article, main, named = stack[-1]
            found.append(Block(path, text, article, main, named))

    def close(index: int) -> None:
        if any(t not in INLINE for t, *_ in stack[index:]):
            flush()
        for tag, *_ in stack[index:]:
            open_[tag] -= 1
        del stack[index:]

    while at < size:
        tag = TAG.search(html, at)
        if not stack[-1][1]:
            parts.append(html[at:tag.start() if tag else size])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if open_[name]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name))
            continue
        if name in VOID:
            parts.append(" ")
            continue
        if name in ENDS_PARAGRAPH or name in SIBLINGS:
            ends, k = SIBLINGS.get(name, {"p"}), len(stack) - 1
            while k and any(open_[t] for t in ends):
                if stack[k][0] in ends:
                    close(k)
                    if name != "tr":
                        break
                elif stack[k][0] not in INLINE and (stack[k][0] in LISTS or ends == {"p"}):
                    break
                k -= 1
        if name not in INLINE:
            flush()
        _, beside, path, article, main, named = stack[-1]
        if name not in INLINE:
            path = paths.below(path, name)
        if not beside:
            beside = name in BESIDE_TAGS or (name == "header" and not (article or main))
            if name == "main":
                named = 0  # what holds the main element is a layout wrapper
            elif word := _name_beside(name, tag[3]):
                names.append(Name(named, path, *word))
                named = len(names) - 1
        article, main = article or at * (name == "article"), main or at * (name == "main")
        stack.append((name, beside, path, article, main, named))
        open_[name] += 1
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else size
    flush()
    return Page(found, paths, names)


def path_scores(found: list[Block], width: int = 1) -> dict[int, float]:
    """Fused ratio of each path: text and punctuation for each of its nodes, smoothed over neighbours in the page."""
    length, marks, nodes = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text, *_ in found:
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        nodes[path] += 1
    fused = [sqrt(length[p] / nodes[p] * (1 + marks[p] / nodes[p])) for p, *_ in found]
    weights = [exp(-k * k / 2) for k in range(-width, width + 1)]
    scores: dict[int, float] = defaultdict(float)
    for i, (path, *_) in enumerate(found):
        near = [(w, fused[j]) for w, j in zip(weights, range(i - width, i + width + 1)) if 0 <= j < len(found)]
        scores[path] += sum(w * v for w, v in near) / sum(w for w, _ in near) / nodes[path]
    return scores


def _weight(found: Iterable[Block]) -> int:
    """Characters of text, punctuation counted twice."""
    return sum(len(b.text) + len(PUNCTUATION.findall(b.text)) for b in found)


def _inherited(names: list[Name], holds) -> list[bool]:
    """For each name, whether ``holds`` is true of it or of a name around it."""
    out = [False]
    for name in names[1:]:
        out.append(out[name.outer] or holds(name))
    return out


def _without_named(page: Page, found: list[Block]) -> list[Block]:
    """The blocks outside elements named like sidebars, banners, comments and the like.

    Layout wrappers have such names too.  Elements of one name that hold most of
    the text, or stand around the best path's ``article``, are wrappers and stay.
    """
    paths, names = page.paths, page.names
    if not any(b.named for b in found):
        return found
    scores, held = path_scores(found), [0] * len(names)
    best = max(scores, key=scores.get)
    for b in found:
        held[b.named] += _weight([b])
    for k in range(len(names) - 1, 0, -1):
        held[names[k].outer] += held[k]
    by_word, nested = defaultdict(int), set()
    for k, name in enumerate(names[1:], 1):
        if names[name.outer].word == name.word or name.outer in nested:
            nested.add(k)
        if names[name.outer].word != name.word:
            by_word[name.word] += held[k]
    wrappers = {word for word, weight in by_word.items() if 2 * weight > held[0]}
    if paths.first[best]["article"]:
        for k in {b.named for b in found if b.path == best}:
            while k:
                if not paths.first[names[k].path]["article"]:
                    wrappers.add(names[k].word)
                k = names[k].outer
    dropped = _inherited(names, lambda n: n.word not in wrappers)
    return [b for b in found if not dropped[b.named]] or found


def _bounded(page: Page, found: list[Block]) -> list[Block]:
    """The blocks inside ``article`` or ``main`` elements, where those hold the page's main text; otherwise all.

    They do if the best path runs through them or one of them has most of the
    text.  Teasers and readers' comments are often ``article`` elements too.
    """
    scores = path_scores(found)
    best = max(scores, key=scores.get)
    for bound in ("article", "main"):
        inside = defaultdict(list)
        for b in found:
            if getattr(b, bound):
                inside[getattr(b, bound)].append(b)
        if inside and (page.paths.first[best][bound] or 2 * max(map(_weight, inside.values())) > _weight(found)):
            return [b for b in found if getattr(b, bound)]
    return found


def _whole(paths: Paths, found: list[Block], holder: int) -> int:
    """The path of the article that ``holder`` is or is a part of.

    It has most of the text, and is no list, quotation or section among paragraphs.
    """
    chain, shared = paths.chain(holder), paths.shared(holder)
    weights, paragraphs = [0] * len(chain), [0] * len(chain)
    for b in found:
        weights[shared[b.path]] += _weight([b])
        paragraphs[shared[b.path]] += paths.tag[b.path] == "p" and paths.above[b.path] == chain[shared[b.path]]
    size, inside, total = len(chain) - 1, weights[-1], sum(weights)
    while size and (paths.tag[chain[size]] in PARTS or 2 * inside <= total or paragraphs[size - 1] > 1):
        size -= 1
        inside += weights[size]
    return chain[size]


def _typical(found: Iterable[Block]) -> float:
    """How long a block the typical character stands in: long for paragraphs, short for menus and notices."""
    sizes = [_weight([b]) for b in found]
    return sum(n * n for n in sizes) / max(1, sum(sizes))


def _parts_of_article(page: Page, found: list[Block], chosen: list[Block], holder: int, share: float) -> list[Block]:
    """``chosen`` and those named elements inside the article that are parts of it after all.

    Their names tell little there: a section called "search" may be about
    searching.  It belongs to the article if its blocks are as long as the
    article's, or if its id comes from its title.
    """
    paths, names = page.paths, page.names
    shared, depth = paths.shared(holder), len(paths.chain(holder)) - 1
    outside = _inherited(names, lambda n: n.own)
    inside = [b for b in found if shared[b.path] == depth and not outside[b.named]]
    kept = set(map(id, chosen))
    groups = defaultdict(list)
    spared = {b.named for b in chosen}
    top = [0] * len(names)  # the outermost element that keeps a name's blocks out
    for k, name in enumerate(names[1:], 1):
        top[k] = top[name.outer] or (k if k not in spared else 0)
    for b in inside:
        if id(b) not in kept and top[b.named]:
            groups[top[b.named]].append(b)
    least = share * _typical(chosen)
    for k, blocks in groups.items():
        if shared[paths.above[names[k].path]] == depth and (names[k].titled or _typical(blocks) >= least):
            kept.update(map(id, blocks))
    return [b for b in found if id(b) in kept]


def main_text(html: str, share: float = 0.5) -> str:
    """The article's blocks, one a line.

    Paths that score ``share`` of the best or more are content.  The element
    that holds them and most of the text is the article, never a list or a
    quotation alone, and all of its blocks are kept, so short paragraphs and
    headings stay.  An ``article`` or ``main`` element that has
    the main text bounds the search and the result.
    """
    page = parse(html)
    if not page.blocks:
        return ""
    paths = page.paths
    own = _inherited(page.names, lambda n: n.own)
    texts = [b for b in page.blocks if not own[b.named]] or page.blocks
    found = _bounded(page, _without_named(page, texts))
    scores = path_scores(found)
    least = share * max(scores.values())
    best = [p for p, s in scores.items() if s >= least]
    holder = best[0]
    if paths.above[holder] and paths.tag[holder] not in ("article", "main", "body"):
        holder = paths.above[holder]
    shared = paths.shared(holder)
    holder = paths.chain(holder)[min(shared[path] for path in best)]
    bound = paths.first[holder]
    holder = bound["article"] or bound["main"] or _whole(paths, found, holder)
    shared, depth = paths.shared(holder), len(paths.chain(holder)) - 1
    chosen = [b for b in found if shared[b.path] == depth]
    if len(texts) > len(found):
        chosen = _parts_of_article(page, texts, chosen, holder, share)
    return "\n".join(b.text for b in chosen)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the column ``text``: the main text of each whole page, empty for null or textless pages."""
    at = pages.columns.index(html)
    return map_batches(pages, lambda batch: {text: pa.array([main_text(h.as_py() or "") for h in batch.column(at)], pa.string())},
                       f"`{text}` string")


def page_text_report(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars, the text's code points."""
    return (extract_text(pages.select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))
