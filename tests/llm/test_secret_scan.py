"""Every password, key and token in this file is made up for the tests."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from lotledger.llm.queries import secret_spans
from lotledger.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)
from tests.support import read_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_scan(text: str | None) -> tuple:
    text = text or ""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind in matches_by_kind
            for match in matches_by_kind[kind]
        ),
        key=lambda span: span[1],
    )
    serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
    )


def test_base_spans_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "ToKen=",
        "toKen=",
        "apikey: '",
        '"',
        " ",
        "=",
        "AKIA",
        "ABC123",
        "0123abcd" * 2,
        "\U0001f600",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2_000)
    ] + EDGE_CASE_TEXTS
    texts += [row["text"] for row in read_rows(sample_dir, "documents")]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    actual = collect_by_doc_id(
        secret_spans(spark, str(tmp_path)),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    assert [row[:-1] for row in actual] == [brute_force_scan(text) for text in texts]
    assert all(
        len(re.findall("assign|access|hex", row[-1])) == sum(row[:3]) for row in actual
    )


def test_flags_literals_assigned_directly_or_indirectly_to_sensitive_names(spark):
    cases = {
        'db_password = "s3cr#t!x"': ["s3cr#t!x"],
        '{"user": "alice1", "clientSecret": "q8!zz-Lm"}': ["q8!zz-Lm"],
        "auth:\n  private_key: Zm9v!YmFy\n  host: db01.local": ["Zm9v!YmFy"],
        "export AWS_SECRET_ACCESS_KEY=wJal9/K7MD": ["wJal9/K7MD"],
        "const apiKey: string = 'k-12345';": ["k-12345"],
        "$config['pwd'] => 'pa$$w0rd'": ["pa$$w0rd"],
        "<Password> x9!k2#m </Password>": ["x9!k2#m"],
        "mysql --password hunter22 -h db": ["hunter22"],
        '#define API_KEY "ab12cd34"': ["ab12cd34"],
        'url = "postgres://app:t0ps3cret@db/x"': ["t0ps3cret"],
        'dsn = "Server=db;Pwd=Xy12345;"': ["Xy12345"],
        'a = "fir5t-part"\nb = a + "sec0nd-part"\nc := b\npassphrase = c': [
            "fir5t-part",
            "sec0nd-part",
        ],
        'X=k9k8k7k6\nTOKEN="${X}"': ["k9k8k7k6"],
        'x = "old-value1"\nx = "new-value2"\nsecret = x\nx = "later-value3"': [
            "new-value2"
        ],
        'char password[32] = "c0ffee!x";\nvar apiToken string = "g0pher!y"': [
            "c0ffee!x",
            "g0pher!y",
        ],
        'ds.setPassword("j4va!pw"); ds.setUser("alice01")': ["j4va!pw"],
        "define('DB_PASSWORD', 'w0rd!press');": ["w0rd!press"],
        'x = "sh4red!v"\nprops.put("db.password", x)': ["sh4red!v"],
        'os.getenv("API_TOKEN", "f4llback!")': ["f4llback!"],
        '<add key="SmtpPassword" value="m4il!pw"/><add key="Host" value="mail01.local"/>': [
            "m4il!pw"
        ],
        "- name: DB_PASSWORD\n  value: k8s!pw12\n- name: DB_HOST\n  value: db01.local": [
            "k8s!pw12"
        ],
        '{"name": "token", "value": "js0n!val"}': ["js0n!val"],
        "private_key: |\n  bWFkZSB1cA\n  Zm9yIHRlc3Q\nhost: db01.local": [
            "bWFkZSB1cA\n  Zm9yIHRlc3Q"
        ],
        "run: |\n  make all\n  export PWD_DB=c1!step2": ["c1!step2"],
        'SECRET = (\n    "fir5t-half"\n    "sec0nd-half"\n)': [
            "fir5t-half",
            "sec0nd-half",
        ],
        'secret = "fir5t-half" +\n    "sec0nd-half";': ["fir5t-half", "sec0nd-half"],
        "Authorization: Bearer m4de.up.t0ken": ["m4de.up.t0ken"],
        'fields = ("password", "username")\nprint("password", "is wrong")': [],
        'parser.add_argument("password", default=None)': [],
        'password = os.environ["DB_PASS"]\ntoken = fetch_it()': [],
        'password = "changeme"\nsecret = "<your secret>"\npwd = "xxxxxxxx"': [],
        'password_file = "/etc/app/pw1"\nmax_tokens = 1000000\ntitle = "a8f!k2#m"': [],
        'if password == "abc12345": pass': [],
        "Here is the secret: patience.": [],
    }
    spans_by_doc = collect_by_doc_id(
        find_secrets(make_documents(spark, list(cases))), "secrets"
    )
    literals = [
        [text[s.start : s.end] for s in spans if s.kind == "literal"]
        for text, spans in zip(cases, spans_by_doc)
    ]
    assert dict(zip(cases, literals)) == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    long_text = generate_prose(random.Random(2), 200_000)
    assignment_chain = (
        "".join(f"v{i + 1} = v{i}\n" for i in range(5_000)) + "pwd = v5000"
    )
    cases = {
        f'\U0001f600 token = "{"ab12" * 10}" and AKIA{"Q7" * 8}.': '\U0001f600 [REDACTED]" and [REDACTED].',
        f"{long_text} pwd='x9!k2#m'": f"{long_text} pwd='[REDACTED]'",
        f"v0 = 'x9!k2#m'\n{assignment_chain}": f"v0 = '[REDACTED]'\n{assignment_chain}",
        **{
            text: text
            for text in [
                *EDGE_CASE_TEXTS,
                "a=" * 50_000,
                'a="' * 30_000,
                "<a>" * 30_000,
            ]
        },
        **{
            text: text
            for text in [
                " a: |\n" * 30_000,
                'setA("' * 30_000,
                "name: a value: " * 10_000,
            ]
        },
    }
    assert collect_by_doc_id(
        redact_secrets(make_documents(spark, list(cases))), "text"
    ) == list(cases.values())
