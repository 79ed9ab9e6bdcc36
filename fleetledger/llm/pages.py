"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. A decision tree
keeps or drops a block by its number of words, the share of its text in
links, its kind of element and its place in or outside the article, all of them
also for the blocks before and after it, and by whether it is part of the page's
furniture. The tree is grown from small pages in which every block is labelled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetledger.llm.textarrays import slices

#: What stands in a tag after its name; a tag that isn't closed ends at the next one.
INSIDE = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<svg\b{INSIDE}(?<=/)>|<(script|style|template|noscript|svg|title|textarea|select|iframe)\b{INSIDE}>.*?(?:</\1\s*>|\Z)"
                   rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({INSIDE})>|<[!?][^>]*>", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without a closing one.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Kinds of elements around a block: a heading, a paragraph or any other, and a plain container.
HEADING, PARAGRAPH, PLAIN = 0, 1, 2
KINDS = dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING) | dict.fromkeys("div section center".split(), PLAIN)
CONTENT, FURNITURE = {"article", "main"}, {"nav", "footer", "aside", "form", "menu", "button", "dialog", "fieldset"}
#: Words of a class, id or role that mark a page's furniture.
MARKED = re.compile(r"(?<![a-z])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|modal"
                    r"|newsletter|subscribe|sidebar|side-bar|menu|navbar|navigation|nav|breadcrumbs?|footer|header|masthead|comments?|replies|respond|disqus|share|sharing|social"
                    r"|related|recommended|widget|toolbar|pagination|login|search)(?![a-z])")
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s>]*))", re.I)
#: Names that tell of a page's layout or state, or of the head of a text, though they hold a marked word.
UNMARKED = re.compile(r"(?:has|no|not|is|with|without)[-_].*|.*[-_](?:open|closed|active|visible|hidden|enabled|disabled)|(?:entry|post|article|story|page|content|section|title)[-_]+header")


@lru_cache(10_000)
def marked(attributes: str) -> bool:
    """Whether a class, id or role names a part of the page's furniture."""
    names = " ".join("".join(value) for value in NAMES.findall(attributes)).lower().split()
    return any(MARKED.search(name) and not UNMARKED.fullmatch(name) for name in names)


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The blocks of a page and their features: words, link share, kind of element, place (1 inside the article, -1 outside it,
    0 if the page has none) and whether it is furniture.

    A main element and the page's first article are no furniture, whatever the names of the elements around them.
    """
    texts, rows, parts, linked = [], [], [], 0
    # Each open tag with its place and the number of marked elements around it that don't count inside.
    open_tags: list[tuple[str, int, int]] = []
    open_names: Counter[str] = Counter()
    # Open elements that are furniture by their tag, content, and furniture by their names.
    places, in_link, at, article_seen, kind = [0, 0, 0], 0, 0, False, PARAGRAPH

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            texts.append(text)
            rows.append((text.count(" ") + 1, min(1.0, linked / len(text)), kind, places[1] > 0, places[0] + places[2] > 0))
        parts.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        parts.append(piece)
        if in_link:
            linked += len(piece.strip())

    # After the last > there is only text.
    for m in TOKEN.finditer(html, 0, html.rfind(">") + 1):
        if m.start() > at:
            add(html[at:m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if tag == "a":
            in_link = 0 if m[2] else 1
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE and not (m[4] and marked(m[4])) and not open_names[tag]:
            continue
        if tag not in INLINE:
            close()
            if tag not in VOID:
                kind = PARAGRAPH if m[2] else KINDS.get(tag, PARAGRAPH)
        if m[2]:
            if open_names[tag]:
                if tag in INLINE:
                    close()
                while open_tags:
                    t, place, hidden = open_tags.pop()
                    open_names[t] -= 1
                    if place >= 0:
                        places[place] -= 1
                    places[2] += hidden
                    if t == tag:
                        break
        elif tag not in VOID and tag not in ("p", "li", "html", "body"):
            place = 1 if tag in CONTENT else 0 if tag in FURNITURE or tag == "header" and not places[1] else 2 if m[4] and marked(m[4]) else -1
            hidden = places[2] if tag == "main" or tag == "article" and not article_seen else 0
            places[2] -= hidden
            article_seen |= tag in CONTENT
            if tag in INLINE and place >= 0:
                close()
            open_tags.append((tag, place, hidden))
            open_names[tag] += 1
            if place >= 0:
                places[place] += 1
        elif m[4] and tag in ("p", "li") and marked(m[4]):
            open_tags.append((tag, 2, 0))
            open_names[tag] += 1
            places[2] += 1
    if at < len(html):
        add(html[at:])
    close()
    found = np.array(rows, float).reshape(-1, 5)
    if (found[:, 3] > found[:, 4]).any():
        found[:, 3] = 2 * found[:, 3] - 1
    return texts, found


def features(rows: np.ndarray) -> np.ndarray:
    """A block's own features and, but for furniture, those of the blocks before and after it."""
    edge = np.zeros((1, 4))
    return np.hstack([rows, np.vstack([edge, rows[:-1, :4]]), np.vstack([rows[1:, :4], edge])]) if len(rows) else np.zeros((0, 13))


def grow(x: np.ndarray, y: np.ndarray, depth: int = 8):
    """A decision tree by least Gini impurity: (feature, limit, tree up to it, tree above) or the share of kept blocks."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, k] <= limit
            a, b = y[low], y[~low]
            cost = len(a) * a.mean() * (1 - a.mean()) + len(b) * b.mean() * (1 - b.mean())
            if best is None or cost < best[0] - 1e-12:
                best = (cost, k, float(limit), low)
    if best is None:
        return share
    _, k, limit, low = best
    return k, limit, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


def decide(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree >= 0.5)
    k, limit, low, high = tree
    return np.where(x[:, k] <= limit, decide(low, x), decide(high, x))


#: Small pages made up for the fit; a block that begins with + is main text.
LABELLED_PAGES = [
    "<nav><a>Home</a></nav><nav><a>All news</a></nav><article><h1>+A title</h1><p>+Short.<p>+A longer paragraph of the text with a few more words in it.<p><a>+See the source</a>"
    "<aside>Read this too, it is quite long and yet no part of it</aside><p>+End.</article><footer>Imprint and all the names of the owners of this page</footer>",
    "<header>The Daily Page</header><main><h2>+Heading</h2><div>+One two three.</div><div class=comments><p>I liked this text very much, thank you all for it</div></main><footer>2020</footer>",
    "<div><a>Start</a></div><div><a>Contact us now</a></div><div><a>More of this</a></div><h1>+How rivers find their way to the sea</h1>"
    "<p>+A page without an article tag has its text in long blocks with few links, like this one here.</p><p>+A second long block follows the first, and it belongs to the text as well, of course.</p>"
    "<p>+Short end of the text.</p><div><a>Next page</a></div><div><a>Previous page</a></div>",
    "<div class=cookie-notice>We use cookies to make this page better for you and for us, do you agree?</div><article><p>+Yes.</p><ul><li>+Item one<li>+Item two</ul><pre>+x = 1</pre></article>",
    "<div class=sidebar><p>About the author of this page, who writes long texts here every week</div><p>+The text of this page is a single block of words that goes on for a while without any link.</p>",
    "<head><meta charset=utf-8><title>Title</title><body><div class='sidebar-right'><article><div class=entry-header><h1>+Title</h1></div><p>+Brief.</p></article>"
    "<div class=comments><article><p>I have read this page twice and can only agree with every word of it</p></article></div></div>",
    "<div class='content has-sidebar'><h1>+The story of a small town by the wide and slow river</h1><p>+The text has no article around it, but the wrapper only tells that a sidebar follows it.</p></div>",
    # Adverts and teasers in plain containers of an article whose text stands in paragraphs.
    "<article><h1>+Rain in the north</h1><div>+By Ann Example</div><p>+It rained for the whole of the week, and the fields by the river are under water now.</p><div>Save half on new boots today</div>"
    "<p>+The farmers hope for a dry month, since most of the seed is still in the barn.</p><div><a>Ten boots you must see</a></div><p>+Rain goes on.</p></article>",
    "<article><p>+The museum opens again in May, after two years of work on its roof and on the old halls.</p><div>Only here: the best seats for the summer</div><p>+Tickets are free.</p>"
    "<div>Advertisement</div><p>+The first show has maps of the coast from four hundred years, many of them never shown before.</p><div><a>Plan your trip with us and save</a></div></article>",
    "<main><p>+Soup needs time.</p><div>Our new pans, now in red</div><p>+Cut the roots into small pieces and let them cook with salt and water for about an hour.</p><div><a>More soups</a></div><p>+Serve hot.</p></main>",
    "<article><p>+The town has a new mayor.</p><div>+She won by nine votes, and said on the steps of the hall that she would first of all mend the roads to the hills.</div><p>+The count took two days.</p>"
    "<div>Cheap flights from the valley</div><p>+Her term begins in June.</p><div>+Before the vote she had run the harbour for eleven years, and most of the fishermen were on her side from the start.</div><p>+More soon.</p></article>",
    # Articles whose whole text stands in plain containers.
    "<article><div>+The bridge is closed.</div><div>+Workers found a crack in one of the two old pillars when they cleaned them on Monday morning.</div><div>+Buses take another way.</div>"
    "<div>+It will take at least three weeks until the first cars can pass over the river again, the town says.</div><div>+Ships may pass.</div></article>",
    "<main><div>+Question one</div><div>+How long does a battery last when the lamp is on for the whole of the night?</div><div>+About nine hours.</div><div>+Question two</div><div>+Can it be used in the rain?</div></main>",
    # Text around an article: its title belongs to it, teasers and notes of the site don't.
    "<h1>The Weekly Note</h1><p>News from the valley, each Friday since the year of the flood</p><article><h2>+A new school</h2><p>+The school has room for ninety children and a garden.</p></article>"
    "<p>You have read one of three free stories of this month</p><h3>Read on</h3><div><a>Old mill sold</a></div>",
    "<div>Free delivery for all orders of this week</div><h1>+The long way home</h1><article><p>+She took the last train and then walked along the shore until the sun came up.</p><p>+It was cold.</p></article><div>All rights reserved</div>",
    "<p>This site is run by friends of the valley, who write, print and carry it to every house, and who are glad about each letter that they get.</p><article><p>+The mill turns again.</p></article>"
    "<div>If you like what you read here, tell your friends about it, or send us a few coins so that we can go on with our work for one more year.</div>",
    "<article><h1>+Late frost</h1><p>+Half of the plums are lost.</p></article><p>The boat of your dreams is waiting for you in our hall by the harbour, with new sails and a warm bed for two, at a price you won't find again.</p>",
    "<div>Valley Post</div><div>Monday</div><p>Sun and wind</p><div>The new lamps are here, and each of them comes with a free table</div><article><p>+The ferry has a new bell.</p><p>+It is loud.</p></article>"
    "<div>Valley Post</div><p>Write to us</p><div>Made with care</div><div>The best of last week: boats, bells and a very old dog</div><p>All times are local</p>",
    "<div>Top offers</div><h3>Your town</h3><div>Pick a town to see its news first</div><h1>+Snow on the pass</h1><article><div>+The pass is closed.</div><div>+Trucks wait in the valley.</div></article>"
    "<div>Offers of the day</div><h3>Help</h3><div>Call us at any time</div><div>Prices may change</div>",
    "<div>Today only: two for one</div><h1>+Bees</h1><article><p>+Bees find their way by the sun, and tell others by a dance.</p></article><h3>Stories that others read</h3><p><a>Wasps</a></p><p>Printed on old paper</p>",
    # Pages without an article: long blocks and what stands between them are text, short lines at the edges and by links aren't.
    "<div>Valley Radio</div><div><a>Live</a></div><div>Listen now</div><div><a>Shows</a></div><h1>+A choir for everyone</h1><p>+The choir meets on Tuesdays in the hall behind the station, and nobody has to read notes.</p>"
    "<p>+Come early.</p><p>+After the break there is tea, and those who like can stay for the second part of the evening.</p><h3>More shows</h3><div><a>Morning talk</a></div><div><a>Night songs</a></div><div>Valley Radio 2021</div>",
    "<div><a>Start</a></div><div>Menu</div><div><a>Games</a></div><h2>+How to play</h2><p>+Each player takes five cards and puts the one with the lowest number on the table.</p><div>Win a trip to the sea</div>"
    "<p>+Who can't play a card has to take one from the stack, and the next player goes on.</p><h3>Other games</h3><div><a>Chess for two</a></div><div>Made in the valley</div>",
    "<h1>+Notes</h1><p>+Milk, bread and tea.</p><p>+Call Ann.</p>",
    "+A page may hold a single line.",
    "<h1>+The baker of the hill</h1><div>+He bakes before the sun is up, and the first loaves are gone by the time the school bell rings.</div><h2>+His oven</h2>"
    "<div>+It was built by his grandmother from the stones of the old town wall, and it never goes cold.</div>",
    "<p>+First of all, <a>read this</a>.</p><ul><li>+Water<li>+Salt</ul><p>+Done.</p><ul><li><a>Next recipe</a><li><a>All recipes of the year</a></ul>",
    "<h2>+Opening hours</h2><table><tr><td>+Monday<td>+nine to five<tr><td>+Sunday<td>+closed</table><div><a>Find the way</a></div>",
    "<div><a>Home</a></div><div>+The old lighthouse will get a new lamp this year, after the storm of last winter broke the glass.</div><div>+The lamp needs far less power than the one before and can be seen from twenty miles away.</div>"
    "<div>Imprint</div><div><a>Contact</a></div>",
]


def varied(rows: np.ndarray, kept: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of a labelled page with other lengths and link shares, where these don't change the label.

    Besides, one block in ten becomes furniture, which is never kept.
    Furniture and text in paragraphs may have any length, furniture and an article's own elements any links. A long
    plain container may only become longer.
    """
    rows, moved = rows.copy(), random.random(len(rows)) < 0.1
    rows[moved, 4] = 1
    kept = kept & ~moved
    plain = rows[:, 2] == PLAIN
    furniture, inside = rows[:, 4] > 0, rows[:, 3] > 0
    free = furniture | kept & (rows[:, 3] >= 0) & (~plain | inside & plain[kept].all())
    rows[free, 0] = random.choice([1, 2, 4, 8, 15, 30, 60, 120], free.sum())
    linked = furniture | free & inside & ~plain
    rows[linked, 1] = random.choice([0, 0, 0, 0.3, 1], linked.sum())
    longer = ~free & kept & (rows[:, 0] >= 12)
    rows[longer, 0] *= random.integers(1, 8, longer.sum())
    return rows, kept


def fitted_tree(variants: int = 30):
    """The tree grown from ``variants`` versions of each labelled page; every call gives the same one."""
    random, x, y = np.random.default_rng(0), [], []
    for page in LABELLED_PAGES:
        texts, rows = text_blocks(page)
        kept = np.array([t.startswith("+") for t in texts])
        for _ in range(variants):
            other, labels = varied(rows, kept, random)
            x.append(features(other))
            y.append(labels)
    return grow(np.vstack(x), np.concatenate(y).astype(float))


def main_text(html: str, tree) -> str:
    texts, rows = text_blocks(html)
    return "\n".join(t for t, keep in zip(texts, decide(tree, features(rows))) if keep)


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``, its number of characters.

    White space inside a block becomes one space and blocks are joined by a line break. A null or empty page, or one
    without main text, has an empty text. Other columns are ignored.
    """
    tree = fitted_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(h or "", tree) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr(f"cast({id_column} as long) page_id", f"{url_column} url", f"{html_column} html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
