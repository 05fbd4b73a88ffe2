"""Tests that XML shredding produces the same records as a standard XML parser.

The corrupt documents are synthetic.
"""

import random
from collections import Counter
from itertools import product
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException

from fare_ledger.functions import xml_levels
from fare_ledger.operators import shredding
from fare_ledger.operators.file_quality import profile_element_paths
from fare_ledger.operators.shredding import shred_xml, split_records
from fare_ledger.plans.building_blocks.queries import xml_value
from fare_ledger.schemas import HISTORY_FEED
from fare_ledger.sources.tables import Tables
from tests.support import (
    to_multiset,
    document,
    make_feed_file,
    make_input_df,
    record,
    collect_tuples,
    write_tables,
)

TAGS = list(HISTORY_FEED.elements.values())
TEXTS = [
    *["1", "007", "a b", "", " ", " x ", "a;b", "a\tb", "a\r\nb", "Ж😀", "a>b", "]]"],
    *[
        "null",
        "$1\\",
        "&amp;",
        "&#13;",
        "&#x1F600;",
        "a<!-- c -->b",
        "a<?p i?>b",
        "<![CDATA[]]>",
    ],
    *["<![CDATA[<docno>&]]>", "x<![CDATA[<OPER><DOCNO>1</DOCNO></OPER>]]>"],
    *[
        "<![CDATA[<!--<]]<<?]]>",
        "a<!--<![CDATA[<?-->b",
        "<?p <!--<![CDATA[<?>c",
        "-->?>",
    ],
]
DECLARATION = '<?xml version="1.0" encoding="windows-1251"?>'
PROLOGUES = ["", "", "\ufeff", "\n", f"\ufeff{DECLARATION}\r\n", "<!--a-->"]
PROLOGUES += ["<?xml version='1.1' standalone = 'no' ?>", "<?xml encoding='UTF-8'?>"]
PROLOGUES += [*PROLOGUES, "<!--a-->&#32;", "<![CDATA[]]>"]
EPILOGUES = ["", "", "", "", "\n", "<!-- z -->", "<?z?>"] * 3
EPILOGUES += [
    "&#32;",
    "<![CDATA[ ]]>\n",
    "&#xA;<!-- z -->",
    "<!-- &#32; -->",
    "<?z ]]>?>",
]
CORRUPT_FRAGMENTS = [
    *"&<\x01\x0c\ufffe",
    "]]>",
    "--",
    "</OPER>",
    "<OPER>",
    "&nbsp;",
    "&#1;",
    "x",
    "<LIST/>",
]


def random_record(rng):
    is_plain = rng.random() < 0.6
    tags = [tag for tag in TAGS if rng.random() < 0.7]
    if not is_plain:
        tags += rng.choices([*TAGS, "NOTE", "docno", "DocNo"], k=rng.randrange(2))
        rng.shuffle(tags)
    whitespace = rng.choice(["", "\r\n\t", " "])
    attribute = "" if is_plain else rng.choice(["", " a='>'"])
    texts = TEXTS[:3] if is_plain and rng.random() < 0.7 else TEXTS
    fields = "".join(
        f"{whitespace}<{tag}{attribute}>{rng.choice(texts)}</{tag}>" for tag in tags
    )
    markup = f"<OPER{attribute}>{fields}{whitespace}</OPER>{whitespace}"
    edge_cases = [
        f"<HELD>{markup}{markup}</HELD>",
        f"<OPER>text{markup}<X><DOCNO>9</DOCNO></X></OPER>",
        f"<LIST>{markup}</LIST>",
        markup.replace("OPER", "oper"),
        "<!-- <OPER><DOCNO>0</DOCNO></OPER> -->",
        "<!--<OPER/><OPER/><OPER/>--><?p <OPER/><OPER/><OPER/>?>",
        "<OPER/>text",
    ]
    return rng.choice(edge_cases) if rng.random() < 0.2 else markup


def random_document(rng):
    records = "".join(random_record(rng) for _ in range(rng.randrange(9)))
    root = rng.choice(["LIST"] * 12 + ["BATCH", "list", None])
    text = f"<{root}>{records}</{root}>" if root else records
    text += rng.choice(EPILOGUES)
    if rng.random() < 0.3:
        offset = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = text[:offset] + rng.choice(
            ["", rng.choice(CORRUPT_FRAGMENTS) + text[offset:]]
        )
    return rng.choice(PROLOGUES) + text


def try_parse_xml(text):
    try:
        return ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        return None


def expected_rows(file_name, text):
    root = try_parse_xml(text)
    if root is None:
        status = {None: "absent", "": "zero_length"}.get(text, "malformed")
    else:
        status = "readable" if root.tag == "LIST" else "wrong_root"
    records = root.findall("OPER") if status == "readable" else []
    for position, element in enumerate(records, start=1):
        nodes_by_tag = {tag: element.findall(tag) for tag in TAGS}
        values = (
            nodes[0].text or None if len(nodes) == 1 else None
            for nodes in nodes_by_tag.values()
        )
        repeated_tag = min(
            (tag for tag, nodes in nodes_by_tag.items() if len(nodes) > 1), default=None
        )
        yield file_name, status, position, *values, repeated_tag
    if not records:
        yield file_name, status, *[None] * 8


def has_element_inside_field(text):
    root = try_parse_xml(text)
    return root is not None and any(root.findall(f"OPER/{tag}/*") for tag in TAGS)


@pytest.fixture(scope="module", params=["random", "sample"])
def files(request, spark, sample_dir):
    if request.param == "sample":
        return Tables(spark, sample_dir).files
    rng = random.Random(0)
    texts = [None, "", *(random_document(rng) for _ in range(5000))]
    rows = [
        document(f"f{index}", text, f"2017-08-{index % 28 + 1:02}")
        for index, text in enumerate(texts)
        if not has_element_inside_field(text)
    ]
    return make_input_df(spark, "feed_files", rows)


@pytest.mark.parametrize(
    "limits", [{}, {"DEEPEST_LEVEL": 3, "LONGEST_TAG": 1, "CHILDREN_PER_BUNDLE": 2}]
)
def test_records_match_standard_parser(files, monkeypatch, limits):
    monkeypatch.setattr(
        shredding, "_parsing_steps", shredding._parsing_steps.__wrapped__
    )
    for name, value in limits.items():
        monkeypatch.setattr(xml_levels, name, value)
    assert_matches_standard_parser(files)


def assert_matches_standard_parser(files_df):
    texts = dict(collect_tuples(files_df, "file_name", "xml_text"))
    expected = to_multiset(
        row for name, text in texts.items() for row in expected_rows(name, text)
    )
    actual = to_multiset(collect_tuples(split_records(files_df.drop("received_at"))))
    assert [
        (str(texts[row[0]])[:999], row)
        for row in (actual - expected) + (expected - actual)
    ][:3] == []


def test_element_path_profile_matches_tree_traversal(files):
    occurrences = Counter()
    empty_counts = Counter()
    received_by_path = {}

    def walk(element, path, file_name, received_at):
        occurrences[path] += 1
        empty_counts[path] += len(element) == 0 and not element.text
        received_by_path.setdefault(path, {})[file_name] = received_at
        for child in element:
            walk(child, f"{path}/{child.tag}", file_name, received_at)

    for file_name, received_at, text in collect_tuples(files):
        if (root := try_parse_xml(text)) is not None:
            walk(root, root.tag, file_name, received_at)
    assert to_multiset(collect_tuples(profile_element_paths(files))) == to_multiset(
        (
            path,
            count,
            empty_counts[path],
            len(received_by_path[path]),
            min(received_by_path[path].values()),
        )
        for path, count in occurrences.items()
    )


def test_xml_value_matches_standard_parser(spark, sample_dir):
    def get_last_doc_no(text):
        root = try_parse_xml(text)
        is_list = root is not None and root.tag == "LIST"
        return (root.findtext("OPER[last()]/DOCNO") or None) if is_list else None

    texts = collect_tuples(Tables(spark, sample_dir).files, "file_name", "xml_text")
    assert dict(collect_tuples(xml_value(spark, sample_dir))) == {
        name: get_last_doc_no(text) for name, text in texts
    }


def test_xml_value_handles_deep_nesting_and_many_attributes(spark, tmp_path):
    attributes = " ".join(f"a{index}='1'" for index in range(12_000))
    edge_cases = {"deep": "<A>" * 5000 + "</A>" * 5000, "crowded": f"<A {attributes}/>"}
    files = [
        make_feed_file(name, markup, record(doc_no="1"))
        for name, markup in edge_cases.items()
    ]
    result_df = xml_value(spark, write_tables(tmp_path, feed_files=files))
    assert dict(collect_tuples(result_df)) == {"deep": "1", "crowded": "1"}


def test_declared_entities_are_never_resolved(spark):
    text = '<!DOCTYPE LIST [<!ENTITY e SYSTEM "file:///nowhere">]><LIST><OPER>&e;</OPER></LIST>'
    files_df = make_input_df(spark, "feed_files", [document("f", text)])
    assert collect_tuples(split_records(files_df), "file_status") == [("malformed",)]
    assert profile_element_paths(files_df).count() == 0


def test_missing_field_is_not_inherited_from_previous_record(spark):
    rows = [
        make_feed_file(
            "f", record(credit_value="5", tran_type="a&b"), record(doc_no="2")
        )
    ]
    shredded_df = shred_xml(make_input_df(spark, "feed_files", rows))
    assert sorted(collect_tuples(shredded_df, "position", "credit_value")) == [
        (1, "5"),
        (2, None),
    ]


def test_large_document_preserves_all_records_in_order(spark):
    doc_numbers = [f"r&{n}" if n % 1000 == 0 else str(n) for n in range(1, 200_001)]
    rows = [make_feed_file("f", *(record(doc_no=doc_no) for doc_no in doc_numbers))]
    shredded_df = shred_xml(make_input_df(spark, "feed_files", rows))
    assert sorted(collect_tuples(shredded_df, "position", "doc_no")) == list(
        enumerate(doc_numbers, start=1)
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<OPER n='1'><Note/><!-- c --><DOCNO><![CDATA[{}]]></DOCNO></OPER>\n",
        "<OPER><NOTE><![CDATA[<b>paid</b></OPER>]]></NOTE><DOCNO>{}</DOCNO></OPER>",
        "<OPER><?check done?><DOCNO>{}</DOCNO></OPER><!-- <OPER/> -->",
        "<OPER путь='a>b'><Итог>1 > 0</Итог><DOCNO>{}</DOCNO></OPER >",
        "<OPER><OPER><DOCNO>0</DOCNO></OPER><DOCNO>{}</DOCNO></OPER>",
        "<OPER><DOCNO>{}</DOCNO><LIST><OPER n='1'/></LIST></OPER><NOTE/>",
    ],
)
def test_parser_child_count_is_bounded_for_many_complex_records(spark, layout):
    files_df = make_input_df(
        spark,
        "feed_files",
        [make_feed_file("f", *map(layout.format, range(1, 50_001)))],
    )
    assert max_parser_child_count(files_df) <= 500
    assert collect_tuples(
        shred_xml(files_df).selectExpr("count_if(position = doc_no)")
    ) == [(50_000,)]


def max_parser_child_count(files_df):
    text_col = shredding._normalize_cdata(files_df.xml_text)
    escaped_df = files_df.select(
        shredding._escape_tags_in_section(shredding._COMMENT, text_col).alias("text")
    )
    restructured_col = xml_levels.restructure_xml(
        "text", ("<B>", "</B>"), "SHEAF", "ANNEX", TAGS
    )
    return max(
        map(
            len,
            try_parse_xml(
                f"<A>{escaped_df.select(restructured_col).first()[0]}</A>"
            ).iter(),
        )
    )


@pytest.mark.parametrize(
    "child",
    [
        "<TRANTYPE>1</TRANTYPE>",
        "<TRANTYPE n='1'><![CDATA[<]]></TRANTYPE><VALUEDATE/>",
        "<TRANTYPE/><OPER><DOCNO>0</DOCNO></OPER>",
        "<NOTE/>text",
    ],
)
def test_parser_child_count_is_bounded_for_many_fields(spark, child):
    wide_record = f"<OPER>{child * 25_000}<DOCNO>2</DOCNO>{child * 25_000}</OPER>"
    rows = [make_feed_file("f", record(doc_no="1"), wide_record, record(doc_no="3"))]
    files_df = make_input_df(spark, "feed_files", rows)
    assert max_parser_child_count(files_df) <= 2 * 500 * (len(TAGS) + 1)
    assert_matches_standard_parser(files_df)


def test_fields_and_corruption_are_detected_at_any_offset_in_wide_record(spark):
    offsets = [0, 1, 497, 498, 499, 750, 997, 998, 999, 1497, 1498, 1499, 1600]
    insertions = ["<DOCNO>1</DOCNO>", "<DOCNO n='1'/>", "<TRANTYPE/>", "</OPER><OPER>"]
    insertions += ["<A>", "</A>"]
    records = [
        f"<OPER>{'<N/>' * offset}{insertion}{'<N/>' * (1600 - offset)}<TRANTYPE>t</TRANTYPE></OPER>"
        for offset in offsets
        for insertion in insertions
    ]
    rows = [make_feed_file(str(index), markup) for index, markup in enumerate(records)]
    assert_matches_standard_parser(make_input_df(spark, "feed_files", rows))


@pytest.mark.parametrize("damage", ["]]>", "<?<p?>", "<!-- <a> -- -->", "<![CDATA[<a>"])
def test_corruption_in_large_document_is_detected(spark, damage):
    records = ["<OPER n='1'/>"] * 600
    files_df = make_input_df(
        spark, "feed_files", [make_feed_file("f", *records, damage, *records)]
    )
    assert collect_tuples(split_records(files_df), "file_status") == [("malformed",)]


def test_element_names_do_not_collide_with_internal_parser_names(spark):
    names = [
        "_other_roots",
        "_stray_text",
        "_unparsed",
        "_UNPARSED",
        "_VALUE",
        "_corrupt_record",
    ]
    names += ["xs_any"]
    templates = [
        "<{0}/>",
        "<{0}>x</{0}>",
        "<LIST/><{0}/>",
        "<LIST><{0}>x</{0}><OPER/></LIST>",
    ]
    templates += ["<LIST><OPER>x<{0}><A/></{0}><DOCNO>1</DOCNO></OPER></LIST>"]
    texts = [template.format(name) for template in templates for name in names]
    files_df = make_input_df(
        spark, "feed_files", [document(str(n), text) for n, text in enumerate(texts)]
    )
    assert_matches_standard_parser(files_df)


def test_parsing_is_independent_of_buffer_boundaries(spark):
    contents = [
        "]]>",
        "]]]>",
        "]] >",
        "<![CDATA[a]]]>",
        "<![CDATA[]]>]]>",
        "<!--]]>-->",
        "&amp;",
    ]
    contents += [
        "<!--a--b-->",
        "<?p ]]>?>",
        "\r\n",
        "<![CDATA[\r\n]]>",
        "😀",
        "&#x1F600;",
    ]
    fields = [
        f"<DOCNO a=']]>'>{'x' * padding}{content}</DOCNO>"
        for padding in range(3930, 4000)
        for content in contents
    ]
    rows = [
        make_feed_file(str(index), f"<OPER>{field}</OPER>")
        for index, field in enumerate(fields)
    ]
    assert_matches_standard_parser(make_input_df(spark, "feed_files", rows))


def test_text_and_markup_combinations_match_standard_parser(spark):
    fragments = [
        "<![CDATA[]]>",
        "<![CDATA[]]]>",
        "<![CDATA[<]]>",
        "<![CDATA[",
        "]]>",
        "]",
        ">",
    ]
    fragments += ["<!--", "-->", "<?p ", "?>", "&amp;", " ", ""]
    contents = sorted(
        {"".join(combination) for combination in product(fragments, repeat=3)}
    )
    contents += [
        f"{start}<![CDATA[]]>]]>{end}"
        for start, end in (("<!--", "-->"), ("<?p ", "?>"))
    ]
    templates = [
        "<LIST><OPER><DOCNO>{}</DOCNO></OPER></LIST>",
        "<LIST><A>{}</A><OPER/></LIST>",
    ]
    templates += [
        "<LIST>{}<OPER/></LIST>",
        "<BATCH>{}</BATCH>",
        "{}<LIST/>",
        "<LIST/>{}",
    ]
    texts = [template.format(content) for template in templates for content in contents]
    files_df = make_input_df(
        spark, "feed_files", [document(str(n), text) for n, text in enumerate(texts)]
    )
    assert_matches_standard_parser(files_df)


@pytest.mark.parametrize("stray", ["a<!--c-->", "<DOCNO>1</DOCNO>"])
def test_large_content_outside_root_is_malformed(spark, stray):
    files_df = make_input_df(
        spark, "feed_files", [document("f", f"<LIST/>{stray * 200_000}\n")]
    )
    assert collect_tuples(split_records(files_df), "file_status") == [("malformed",)]


def test_deeply_nested_documents_are_fully_parsed_and_validated(spark):
    first_record = record(doc_no="1")
    second_record = record(doc_no="2")
    fragments = [
        "<B/>",
        f"x{first_record}<!--<A>--><![CDATA[</A>]]>",
        "<B></C>",
        "<B><C></B></C>",
        "&",
        "<A>",
    ]
    fragments += ["</A>", "<B n='1' n='2'/>"]
    templates = [
        f"<LIST>{first_record}{{}}{second_record}</LIST>",
        "<LIST><OPER>{}<DOCNO>3</DOCNO></OPER></LIST>",
        "<BATCH>{}</BATCH>",
        f"<LIST>{first_record}{{}}",
    ]
    texts = [
        template.format(
            "<A><oper>" * pair_count + fragment + "</oper>text</A>" * pair_count
        )
        for template in templates
        for fragment in fragments
        for pair_count in (224, 449, 450, 600, 10_000)
    ]
    files_df = make_input_df(
        spark, "feed_files", [document(str(n), text) for n, text in enumerate(texts)]
    )
    assert_matches_standard_parser(files_df)
    assert shred_xml(files_df).count() == 2 * 5 * 3


def test_many_and_large_attributes_are_parsed_and_validated(spark):
    many_attrs = " ".join(f"a{n}='{n}'" for n in range(3000))
    long_attr = f' scan = "{"x]]>" * 200_000}" '
    suffixes = [
        "",
        " DOCNO='&amp;\"'",
        " a7='again' scan=''",
        " b='&'",
        " b='<'",
        " 1='1'",
        " b",
    ]
    suffixes += [" b='1'c='2'", " b='\x01'", " b='1'x", "/"]
    texts = [
        text
        for attributes in (many_attrs, long_attr)
        for suffix in suffixes
        for text in (
            f"<LIST><OPER {attributes}{suffix}><DOCNO {attributes}>1</DOCNO></OPER></LIST>",
            f"<LIST {attributes}{suffix}/>",
            f"<LIST></LIST {attributes}{suffix}>",
        )
    ]
    files_df = make_input_df(
        spark, "feed_files", [document(str(n), text) for n, text in enumerate(texts)]
    )
    assert_matches_standard_parser(files_df)
    assert shred_xml(files_df).count() == 4


@pytest.mark.parametrize(
    ("text", "fault"), [("", "zero_length"), ("<LIST><OPER></OPER>", "malformed")]
)
def test_strict_mode_raises_with_corrupt_file_name(spark, text, fault):
    files_df = make_input_df(
        spark,
        "feed_files",
        [make_feed_file("good", record()), document("bad one", text)],
    )
    with pytest.raises(PySparkException, match=f"bad one: {fault}"):
        shred_xml(files_df, strict=True).count()
