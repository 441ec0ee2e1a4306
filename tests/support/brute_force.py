"""Brute-force reference implementations used to verify the Spark jobs."""

import gzip
import io
import zipfile
from html.parser import HTMLParser
from xml.etree import ElementTree

from reelyard.functions.cells import MISSING_MARKERS
from reelyard.functions.markup import BLOCK_ELEMENTS
from reelyard.schemas import RECORD_COLUMNS


def extract_archive_members(files):
    """Yield (file, member name, bytes) for each member of the readable archives in ``files`` (landing file dicts)."""
    for file in files:
        name = file["file_path"].split("/")[-1]
        content = file["content"]
        try:
            if content and name[1:].endswith(".gz"):
                yield file, name[:-3], gzip.decompress(content)
            elif name[1:].endswith(".zip"):
                archive = zipfile.ZipFile(io.BytesIO(content))
                members = {
                    entry.filename: archive.read(entry)
                    for entry in archive.infolist()
                    if not entry.is_dir()
                }
                yield from ((file, *member) for member in members.items())
        except (EOFError, zipfile.BadZipFile):
            continue


def parse_csv(text):
    """Parse CSV text into records, character by character. Return None if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    state = "start"
    index = 0
    while index < len(text):
        char, step = text[index], 1
        if state == "quoted":
            if text.startswith('""', index):
                field, step = field + '"', 2
            elif char == '"':
                state = "plain"
            else:
                field += char
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif text.startswith(("\n", "\r\n"), index):
            if fields or state != "start":
                records.append([*fields, field])
            fields = []
            field = ""
            state = "start"
            step = 2 if char == "\r" else 1
        else:
            field, state = field + char, "plain"
        index += step
    if fields or state != "start":
        records.append([*fields, field])
    return None if state == "quoted" else records


def movie_records(files):
    """Yield the movie records in the landing files as dicts, including ``file_path`` and ``arrived_at``."""
    for file, name, content in extract_archive_members(files):
        records = (
            parse_csv(content.decode("utf-8-sig"))
            if name.split("/")[-1] == "movies_metadata.csv"
            else None
        )
        if records and set(RECORD_COLUMNS) <= set(records[0]):
            for record in records[1:]:
                cells = {
                    column: cell
                    for column, cell in zip(records[0], record)
                    if cell not in MISSING_MARKERS
                }
                file_metadata = {
                    "file_path": file["file_path"],
                    "arrived_at": file["arrived_at"],
                }
                yield file_metadata | {
                    column: cells.get(column) for column in RECORD_COLUMNS
                }


def parse_dump_documents(files):
    """Yield (file path, title, url, abstract) for each dump document in the landing files."""
    for file, name, content in extract_archive_members(files):
        try:
            documents = (
                ElementTree.fromstring(content).iter("doc")
                if name.endswith("abstract.xml")
                else []
            )
        except ElementTree.ParseError:
            continue
        for doc in documents:
            texts = (doc.findtext(tag, "") for tag in ("title", "url", "abstract"))
            title, url, abstract = (text.strip(" \t\r\n") or None for text in texts)
            yield file["file_path"], title and title.removeprefix(
                "Encyclopedia: "
            ), url, abstract


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.paragraphs = []
        self.links = []
        self.in_paragraph = False
        self.in_code = False

    def handle_starttag(self, tag, attributes):
        self.in_code = tag in ("script", "style")
        if tag in BLOCK_ELEMENTS:
            self.in_paragraph = tag == "p"
            self.paragraphs += [""] * self.in_paragraph
        if tag == "a":
            self.links.append(dict(reversed(attributes)).get("href") or "")

    def handle_endtag(self, tag):
        self.in_code = False
        self.in_paragraph &= tag not in BLOCK_ELEMENTS

    def handle_data(self, data):
        if self.in_paragraph and not self.in_code:
            self.paragraphs[-1] += data


def read_page(page):
    """Parse an HTML page and return an object with its ``paragraphs`` and ``links``."""
    parser = _PageParser()
    parser.feed(page)
    parser.close()
    return parser


def extract_trigrams(text):
    normalized = "".join(
        char for char in text.lower() if char.isalpha() or char.isdecimal()
    )
    return {normalized[start : start + 3] for start in range(len(normalized) - 2)}


def find_similar_pairs(left_texts, right_texts, threshold):
    """Return the trigram Jaccard similarity of every pair of texts that meets the threshold."""
    trigrams = {text: extract_trigrams(text) for text in {*left_texts, *right_texts}}
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b])) for a in left_texts for b in right_texts
    )
    similarities = {
        (a, b): overlap / (len(trigrams[a]) + len(trigrams[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
