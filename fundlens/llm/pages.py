"""Main text of web pages: boosted trees score the nodes of a page, decoding keeps the choices consistent."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 400
NODES_PER_PAGE = 200  # of a training page, evenly spaced
NAMES_PER_NODE = 50
ROUNDS = 40
CHANGE_COST = 0.1

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "dfn", "em", "font", "i", "img", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
NO_TEXT = {"head", "script", "style", "button", "select", "textarea", "noscript", "template", "iframe", "svg"}
PARAGRAPHS = {"p", "blockquote", "pre", "figcaption"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CLOSES = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "tr", "td", "th"},
          "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "option": {"option"}, "body": {"head"}}

# Names that usually stand for parts beside the text. Each counts as PRIOR examples seen before; pages can outweigh them.
BESIDE = {"<nav>", "<footer>", "<aside>", "<form>", "<dialog>", "<page header>", "ad", "ads", "advert", "advertisement",
          "banner", "breadcrumb", "comment", "comments", "cookie", "cookies", "footer", "menu", "navigation",
          "newsletter", "popup", "promo", "sidebar", "sponsored", "subscribe"}
PRIOR = 5
LIMIT = 3.0  # of the evidence of one name, in log-odds


class PageTree(HTMLParser):
    """Block-level nodes of a page in document order and its text blocks as (node, text)."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.names, self.article, self.silent = [-1], [""], [()], [False], [False]
        self.open, self.open_tags, self.blocks, self.text = [0], Counter(), [], []
        self.linked, self.in_link = [0], False
        self.feed(html or "")
        self.close()
        self._end_block()
        self._measure()

    def _end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1], text))
        self.text = []

    def _close_last(self):
        self._end_block()
        self.open_tags[self.tags[self.open.pop()]] -= 1
        self.in_link = False

    def handle_starttag(self, tag, attrs):
        if tag in INLINE or tag in VOID:
            self.in_link |= tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self._end_block()
        while self.tags[self.open[-1]] in CLOSES.get(tag, {"p"}):
            self._close_last()
        up = self.open[-1]
        name = "<page header>" if tag == "header" and self.tags[up] in ("", "html", "body") else f"<{tag}>"
        names = {w for k, v in attrs if k in ("class", "id", "role") for w in (v or "").lower().split()}
        self.open.append(len(self.tags))
        self.open_tags[tag] += 1
        self.parent.append(up)
        self.tags.append(tag)
        self.names.append(tuple(sorted(names | ({name} & BESIDE))))
        self.article.append(self.article[up] or tag in ("article", "main"))
        self.silent.append(self.silent[up] or tag in NO_TEXT)
        self.linked.append(0)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if self.open_tags[tag]:
            while self.tags[self.open[-1]] != tag:
                self._close_last()
            self._close_last()

    def handle_data(self, data):
        if not self.silent[self.open[-1]]:
            self.text.append(data)
            if self.in_link:
                self.linked[self.open[-1]] += len(data.strip())

    def _measure(self):
        """Sizes of all subtrees, and the wrappers: nodes that hold the title and most of the text."""
        count = len(self.tags)
        self.size, self.nodes, self.links = np.zeros(count), np.ones(count), np.array(self.linked, float)
        for node, block in self.blocks:
            self.size[node] += len(block)
        for n in range(count - 1, 0, -1):
            for total in (self.size, self.nodes, self.links):
                total[self.parent[n]] += total[n]
        node = self.tags.index("h1") if "h1" in self.tags else -1
        self.titled = np.zeros(count, bool)
        while node >= 0:
            self.titled[node] = True
            node = self.parent[node]
        self.wrapper = (2 * self.size > self.size[0]) & (self.titled | (not self.titled.any()))

    def labels(self) -> np.ndarray | None:
        """Whether each node is main text: inside the element that the page marks as its article.

        A page without the mark is labelled by its innermost wrapper, one without a title not at all.
        """
        if any(self.article):
            return np.array(self.article)
        if not self.titled.any():
            return None
        inside = np.zeros(len(self.tags), bool)
        inside[np.flatnonzero(self.wrapper & self.titled)[-1:]] = True
        for n in range(1, len(inside)):
            inside[n] |= inside[self.parent[n]]
        return inside

    def names_around(self, node: int) -> list[str]:
        """Names of a node and the nodes around it; those of wrappers say nothing about a part of the page."""
        found = []
        while node > 0 and len(found) < NAMES_PER_NODE:
            if not self.wrapper[node]:
                found += self.names[node]
            node = self.parent[node]
        return found

    def evidence(self, known: dict[str, float]) -> np.ndarray:
        """Per node the strongest evidence against main text among the names around it."""
        worst = np.zeros(len(self.tags))
        for n in range(1, len(worst)):
            own = () if self.wrapper[n] else (known.get(name, 0.0) for name in self.names[n])
            worst[n] = min(worst[self.parent[n]], *own, 0.0)
        return worst

    def layout(self) -> np.ndarray:
        """Per node: kind, depth, subtree size, text, density, link share and place among siblings, also of its parent."""
        count = len(self.tags)
        depth, place, siblings = np.zeros(count), np.zeros(count), np.zeros(count)
        for n in range(1, count):
            depth[n] = depth[self.parent[n]] + 1
            place[n] = siblings[self.parent[n]]
            siblings[self.parent[n]] += 1
        up = np.maximum(self.parent, 0)
        share = self.links / (self.size + 1)
        kinds = [np.array([tag in kind for tag in self.tags], float) for kind in (PARAGRAPHS, HEADINGS, {"li"})]
        return np.stack([*kinds, depth, np.log(self.nodes), np.log1p(self.size), np.log1p(self.size / self.nodes), share,
                         siblings[up], place / np.maximum(1, siblings[up]), self.size / (self.size[up] + 1),
                         share[up], self.size[up] / (self.size[0] + 1), self.titled[up] & (up > 0)], axis=1)


class BoostedTrees:
    """Logistic gradient boosting of two-level trees."""

    def __init__(self):
        self.trees: list[tuple] = []

    @staticmethod
    def _split(x, gradient, weight):
        """Best (feature, threshold) by squared gradient over curvature."""
        best = (-1.0, 0, np.inf)
        for feature in range(x.shape[1]):
            for threshold in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, 17)[:-1], method="lower")):
                left = x[:, feature] <= threshold
                gain = sum(gradient[side].sum() ** 2 / (weight[side].sum() + 1) for side in (left, ~left))
                if gain > best[0] + 1e-9:
                    best = (gain, feature, threshold)
        return best[1:]

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS, rate: float = 0.5) -> BoostedTrees:
        for _ in range(rounds if len(x) else 0):
            p = 1 / (1 + np.exp(-self.score(x)))
            gradient, weight = y - p, p * (1 - p)
            top = self._split(x, gradient, weight)
            tree = [top]
            for side in (x[:, top[0]] <= top[1], x[:, top[0]] > top[1]):
                below = self._split(x[side], gradient[side], weight[side]) if side.any() else (0, np.inf)
                low = side & (x[:, below[0]] <= below[1])
                tree.append((*below, *(rate * gradient[s].sum() / (weight[s].sum() + 1) for s in (low, side & ~low))))
            self.trees.append(tuple(tree))
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that a node holds main text."""
        total = np.zeros(len(x))
        for (feature, threshold), left, right in self.trees:
            low, high = (np.where(x[:, f] <= t, a, b) for f, t, a, b in (left, right))
            total += np.where(x[:, feature] <= threshold, low, high)
        return total


class PageModel:
    """Names with their evidence, and the trees that weigh it against the layout.

    Without any page to learn from, the names decide alone.
    """

    def __init__(self, names: Iterable[list[str]], layout: np.ndarray, labels: np.ndarray):
        names = list(names)
        seen = {True: Counter(), False: Counter({name: PRIOR for name in BESIDE})}
        for around, label in zip(names, labels):
            seen[bool(label)].update(set(around))
        self.known = {name: float(np.clip(np.log((seen[True][name] + 0.05) / (seen[False][name] + 0.05)), -LIMIT, LIMIT))
                      for name in seen[True] | seen[False]}
        worst = np.array([min([0.0, *(self.known[name] for name in around)]) for around in names])
        # Each node is also shown without its names, so that the trees learn to judge unknown names by the layout,
        # and main text also under a name that speaks against it, so that they learn to trust such names.
        main = labels > 0
        evidence = np.concatenate([worst, np.zeros(len(worst)), np.full(main.sum(), -LIMIT)])
        x = np.column_stack([evidence, np.concatenate([layout, layout, layout[main]])])
        self.trees = BoostedTrees().fit(x, np.concatenate([labels, labels, np.zeros(main.sum())]))

    def text(self, html: str | None) -> str:
        tree = PageTree(html)
        evidence = tree.evidence(self.known)
        learnt = self.trees.score(np.column_stack([evidence, tree.layout()]))
        return main_text(tree, learnt if self.trees.trees else 1 + evidence)


def main_text(tree: PageTree, scores: np.ndarray) -> str:
    """Blocks of the best consistent choice: a subtree is kept whole, dropped whole, or decided by its parts."""
    count = len(tree.tags)
    own = np.zeros(count)
    for node, block in tree.blocks:
        own[node] += scores[node] * np.log1p(len(block))
    whole, parts = own.copy(), np.maximum(own, 0) - CHANGE_COST
    choice = [""] * count
    for n in range(count - 1, -1, -1):
        value, choice[n] = max((whole[n], "keep"), (0.0, "drop"), (parts[n], "parts"))
        if n:
            whole[tree.parent[n]] += whole[n]
            parts[tree.parent[n]] += value
    kept = np.zeros(count, bool)
    for n in range(count):
        above = choice[tree.parent[n]] if n else "parts"
        if above != "parts":
            choice[n] = above
        kept[n] = choice[n] == "keep" or (choice[n] == "parts" and own[n] > 0)
    return "\n\n".join(block for node, block in tree.blocks if kept[node])


def fit_pages(pages: DataFrame, max_pages: int = TRAINING_PAGES) -> PageModel:
    """Learn from the pages' own article marks; at most `max_pages`, chosen by a hash of their content.

    The mark itself is no feature, so that what is learnt also holds for pages
    without it. Parts of an article named like advertising or comments are left out: their mark is no proof.
    """

    def nodes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch["html"]:
                tree = PageTree(html)
                labels = tree.labels()
                if labels is not None:
                    held = sorted({node for node, _ in tree.blocks})
                    held = held[::len(held) // NODES_PER_PAGE + 1]
                    names = [tree.names_around(n) for n in held]
                    rows = pd.DataFrame({"x": list(tree.layout()[held]), "names": names, "y": labels[held].astype(float)})
                    yield rows[[not (y and BESIDE & set(around)) for y, around in zip(rows["y"], names)]]

    chosen = pages.filter("html IS NOT NULL").select("html", F.xxhash64("html").alias("h")).orderBy("h").limit(max_pages)
    rows = chosen.select("html").mapInPandas(nodes, "x array<double>, names array<string>, y double").toPandas()
    layout = np.stack(rows["x"]) if len(rows) else PageTree("").layout()[:0]
    return PageModel(rows["names"], layout, rows["y"].to_numpy(float))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page as (page_id, url, text, n_chars).

    Null or empty pages and pages without main text give an empty text.
    Repeated rows give repeated results; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    model = fit_pages(pages)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([model.text(h) for h in html], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
