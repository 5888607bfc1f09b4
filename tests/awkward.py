"""Edge-case input tables, skewed so that one key, run and domain account for a third of the rows.

All data is synthetic, including the deliberately corrupted JSON.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.support import timestamp_at

AGENCY = "00900100000180"
HOT_KEY = f"{AGENCY}-1-000000000/2024"
# The last two keys sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    f" {HOT_KEY}",
    f"{HOT_KEY}\n",
    "a",
    "A",
    "～",
    "\U0001f600",
]

STRING_FIELD_VALUES = {
    "cnpj": [
        AGENCY,
        AGENCY,
        "11222333000144",
        "900100000180",
        "00.900.100/0001-80",
        "",
        None,
    ],
    "razaoSocial": [
        "Universidade de São Zé",
        " UNIVERSIDADE  DE SAO ZE",
        "Câmara",
        "",
        " ",
        None,
    ],
    "municipioNome": ["São Zé", "Vila Nova", None],
    "ufSigla": ["PE", "PE", "PE", "SP", "BA", "pe", "PE ", "PE\n", "", None],
    "objetoCompra": [
        "Aquisição de merenda escolar",
        "AQUISICAO\tde  merenda\r\nESCOLAR ",
        "Aquisição de merenda escolar",
        "escolar-aquisição",
        "Aquisição pré-escolares",
        "aquisição2 escolar",
        "REGISTRO DE preços",
        " registro de preços",
        "regiſtro de preços",
        'linha "um"\nlinha \\ dois \x01',
        "enchimento " * 2000 + "aquisição escolar",
        " \t\r\n",
        " ",
        "",
        None,
    ],
    "modalidadeNome": ["Pregão", "Dispensa", "", None],
    "situacaoCompraNome": [
        "Divulgada",
        "Divulgada",
        "Suspensa",
        "Anulada",
        "suspensa",
        "",
        None,
    ],
    "linkSistemaOrigem": [
        "https://www.a.example/x",
        " HTTP://WWW.A.example:80?q ",
        "https://www.www.b.example#f",
        "https://www.",
        "https:///x",
        "\thttps://a.example",
        "ftp://a.example",
        "",
        None,
    ],
    "dataPublicacaoPncp": [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00",
        "2025-01-01T00:00:00",
        "2025-12-31T23:30:00-03:00",
        "2025-12-31",
        "2024-12-26T10:00:00",
        "2024-12-25T10:00:00",
        "2024-02-29T10:00:00",
        "2025-02-29T10:00:00",
        "2026-01-01T00:00:00",
        "2025-11-05T08:00:00",
        "2025-1-5T08:00:00",
        "2025-12-32",
        "2025-03",
        "31/12/2025",
        "",
        None,
    ],
    "codigoMunicipioIbge": ["2690001", "2690001", "3590002", " 2690001", "", None],
}
VALUES = [None, 0.0, -0.0, -5.5, 0.01, 100000.0, 100000.0, 250000.75, 5000000.0, 1e22]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"srp":true}]',
    '{"srp":tr',
    "{} x",
]
PADDED_OBJECTS = ["{}", "\t{\r\n} \n", ' {"processo": " } "}\t']
TYPE_MISMATCH_VALUES = [18, 6.5, "6", True, [], {}, [1], {"cnpj": 5}, 2**40]
EXTRA_FIELD_VALUES = {
    "processo": ["1/2025", "", 5, None, {"a": 1}],
    "srp": [True, True, False, "true", "S", 1, None],
    "SRP": [True],
    "valorTotalHomologado": [10, 10.5, 1e21, "10", None],
    "amparoLegal": [
        {"codigo": 18, "nome": "Norma"},
        {"codigo": 18.0},
        {"codigo": "18"},
        {"codigo": 18.5},
        {"codigo": 2**70},
        [{"codigo": 18}],
        "texto",
        None,
    ],
    "amparoLegal.codigo": [18],
    "etiquetas": [["urgente"], ["Urgente", None, 3], [["urgente"]], "urgente", []],
    "fontesOrcamentarias": [
        [{"codigo": 2, "nome": "A"}, {"codigo": 2.0}, {"codigo": "2"}, 2, None],
        [None, {"nome": "B"}],
        [{"nome": 3}],
        {"codigo": 2},
        [],
    ],
    "orgaoSubRogado": [
        {"unidade": {"codigo": 4, "ramais": [1, [2, {"x": []}]]}},
        {"unidade": 4},
    ],
    "revisao": [{"nota": "ok", "autor": "x"}, 3],
    "doc_id": ["shadowed"],
}
FILTERS = [
    None,
    "{}",
    "",
    "[]",
    '{"srp":',
    '{"srp":true}',
    '{"srp":1}',
    '{"srp":"true"}',
    '{"srp":null}',
    '{"amparoLegal.codigo":18}',
    '{"amparoLegal.codigo":1.8e1,"srp":true}',
    '{"amparoLegal.codigo":null}',
    '{"amparoLegal":{"codigo":18}}',
    '{"etiquetas":["urgente"]}',
    '{"etiquetas":"urgente"}',
    '{"orgaoEntidade":null}',
    '{"orgaoEntidade":"nested"}',
    '{"orgaoEntidade.cnpj":900100000180}',
    '{"orgaoEntidade.cnpj":"900100000180"}',
    '{"OrgaoEntidade.cnpj":null,"situacaoCompraNome":""}',
    '{"valorTotalEstimado":0}',
    '{"valorTotalEstimado":1e22}',
    '{"valorTotalEstimado":250000.750}',
    '{"codigoModoDisputa":0.0}',
    '{"codigoModoDisputa":false}',
    '{"doc_id":"shadowed"}',
    '{"processo":"null"}',
]


class _TestDataGenerator(random.Random):
    def key(self) -> str | None:
        draw = self.random()
        if draw < 1 / 3:
            return HOT_KEY
        return (
            self.choice(EDGE_CASE_KEYS)
            if draw < 0.4
            else f"{AGENCY}-1-{self.randrange(700)}/2025"
        )

    def texts(self, *names: str) -> dict:
        return {name: self.choice(STRING_FIELD_VALUES[name]) for name in names}

    def notice(self) -> dict:
        agency = self.texts("cnpj", "razaoSocial")
        unit = self.texts("municipioNome", "ufSigla")
        return {
            "numeroControlePNCP": self.key(),
            "orgaoEntidade": self.choice([agency] * 9 + [None]),
            "unidadeOrgao": self.choice([unit] * 9 + [None]),
            "valorTotalEstimado": self.choice(
                [*VALUES, *[self.randrange(10**8) / 100] * 6]
            ),
            "codigoModalidadeContratacao": self.choice([6, 6, 6, 6, 8, 8, 0, None]),
            "codigoModoDisputa": self.choice([0, 1, None]),
            **self.texts(*list(STRING_FIELD_VALUES)[4:]),
        }

    def extras(self) -> dict:
        return {
            name: self.choice(v)
            for name, v in EXTRA_FIELD_VALUES.items()
            if self.random() < 0.6
        }

    def spoiled(self, fields: dict) -> dict:
        """Randomly drop some fields and set others to a value of the wrong type."""
        corrupted = {
            name: value for name, value in fields.items() if self.random() > 0.03
        }
        for name, value in corrupted.items():
            if self.random() < 0.03:
                corrupted[name] = self.choice(TYPE_MISMATCH_VALUES)
            elif isinstance(value, dict):
                corrupted[name] = self.spoiled(value)
        return corrupted

    def elements(self, record_factory) -> list:
        malformed_elements = [None, 3, "text", [], [{}], {}]
        return [
            record_factory() if self.random() > 0.1 else self.choice(malformed_elements)
            for _ in range(self.randrange(16))
        ]

    def raw_record(self) -> dict:
        record = self.notice() | self.extras()
        if record["unidadeOrgao"] and self.random() < 0.5:
            record["unidadeOrgao"]["nomeUnidade"] = "Unidade 1"
        return self.spoiled(record)

    def flat_record(self) -> dict:
        record = {
            "id": self.key(),
            "uf": "PE",
            "valor": 1.5,
            "data_publicacao": "2025-03-09T02:30",
        }
        return self.spoiled(record | {"objetoCompra": "ignored", "Status": "ignored"})

    def dump(self, value: object) -> str:
        return json.dumps(
            value, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def payload(self, record_factory, default_shape: str) -> str | None:
        elements = self.elements(record_factory)
        totals = [self.randrange(40), 7.0, 7.5, "9", None]
        shapes = {
            "envelope": {
                "data": elements,
                "totalRegistros": self.choice(totals),
                "totalPaginas": self.choice(totals),
            },
            "array": elements,
            "record": record_factory(),
        }
        if self.random() < 0.7:
            return self.dump(shapes[default_shape])
        edge_cases = [
            *shapes.values(),
            {},
            {"data": None},
            {"data": "[]"},
            {"data": {}},
            {"Data": elements},
        ]
        valid_json = self.dump(shapes[default_shape])
        return self.choice(
            [
                *map(self.dump, edge_cases),
                *NON_OBJECT_PAYLOADS,
                valid_json[:-1],
                valid_json + "]",
                valid_json + valid_json,
            ]
        )

    def status(self) -> int | None:
        return self.choice([200] * 14 + [None, 204, 301, 400, 503])

    def patch(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(NON_OBJECT_PAYLOADS)
        fields = self.raw_record() | {
            "orgaoEntidade.razaoSocial": self.choice(["Novo", None, 3]),
            "unidadeOrgao.ufSigla": self.choice(["RJ", None, []]),
            "unidadeOrgao.nomeUnidade": "Outra",
            "SituacaoCompraNome": "Encerrada",
            "amparoLegal.nome": self.choice(["Nova norma", None, 4]),
            "revisao.nota": self.choice(["visto", None, {"a": [1]}]),
            "revisao.nota.a.b": 1,
        }
        return self.dump(dict(self.sample(sorted(fields.items()), self.randrange(6))))

    def requests(self, n: int) -> list[dict]:
        rows = [
            {
                "request_id": i,
                "requested_at": timestamp_at(self.randrange(60)),
                "notice_key": self.key(),
                "new_data": self.patch(),
            }
            for i in self.sample(range(-50, 5000), n)
        ]
        return rows + self.choices(rows, k=n // 8)

    def university(self) -> dict:
        school_id = self.randrange(150)
        names = [f"School {school_id}"] * 12 + [
            "universidade de são zé",
            "Universidade de Sao Ze",
            " ",
            None,
        ]
        chained_domains = (
            [f"d{school_id}.example", f" D{school_id + 1}.EXAMPLE"]
            if school_id < 90
            else []
        )
        extra_domains = self.sample([None, "", " ", f"own{school_id}.example"], 2)
        hot_domains = ["hub.example"] * 2 if school_id >= 100 else []
        return {
            "name": self.choice(names) if school_id >= 100 else names[0],
            "country": self.choice(["Brazil"] * 5 + ["brazil", "Chile", None]),
            "state_province": self.choice(["Sul", "", None]),
            "web_pages": self.choice(
                [["https://a.example", None, "", "https://a.example"], [], None]
            ),
            "domains": self.choice(
                [chained_domains + extra_domains + hot_domains] * 8 + [[], None]
            ),
        }

    def university_record(self) -> dict:
        record = self.university()
        record["state-province"] = record.pop("state_province")
        return self.spoiled(record)


def tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _TestDataGenerator(seed)
    doc_ids = generator.sample(range(-(10**5), 10**5), 1200)
    stored_notices = [
        {
            "doc_id": doc_id,
            "batch_id": generator.randrange(8),
            "ingested_at": datetime(2025, 3, 9, 2, 30)
            + timedelta(days=19 * generator.randrange(-3, 12)),
            "extra_json": generator.choice(
                [generator.dump(generator.extras())] * 30
                + PADDED_OBJECTS
                + NON_OBJECT_PAYLOADS
            ),
            **generator.notice(),
        }
        for doc_id in doc_ids
    ]
    stored_notices[0]["ingested_at"] = datetime(2025, 7, 1)
    pages = [
        {
            "page_id": page_id,
            "run_id": generator.choice(
                [1, generator.randrange(12), generator.randrange(12)]
            ),
            "fetched_at": datetime(2026, 3, 8)
            + timedelta(minutes=30 * generator.randrange(12)),
            "data_inicial": "20250101",
            "data_final": "20251231",
            "codigo_modalidade": 6,
            "codigo_modo_disputa": generator.choice([0, None]),
            "uf": generator.choice(["PE", "", "a b*~&é%7E", None]),
            "pagina": generator.randrange(-1, 20),
            "tamanho_pagina": 10,
            "http_status": generator.status(),
            "payload": generator.payload(generator.raw_record, "envelope"),
        }
        for page_id in generator.sample(range(-20, 900), 160)
    ]
    uploads = [
        {
            "upload_id": upload_id,
            "received_at": timestamp_at(upload_id),
            "db_name": generator.choice(
                ["compras", "compras", "Compras", "a-b", "a", ""]
            ),
            "collection_name": generator.choice(
                ["avisos_bruto"] * 4
                + ["c", "b-c", "revisão 1", "../x", "007", "", "n" * 300]
            ),
            "payload": generator.payload(
                generator.choice([generator.raw_record, generator.flat_record]),
                generator.choice(["envelope", "array", "record"]),
            ),
        }
        for upload_id in range(100)
    ]
    responses = [
        {
            "response_id": response_id,
            "fetched_at": timestamp_at(generator.randrange(5)),
            "asked_country": generator.choice(["Brazil", "Côte d'Ivoire", "A & B"]),
            "http_status": generator.status(),
            "payload": generator.payload(generator.university_record, "array"),
        }
        for response_id in range(40)
    ]
    filters = [
        (filter_json, max_rows)
        for filter_json in FILTERS
        for max_rows in (generator.choice([0, None]), generator.choice([1, 7]))
    ]
    filters += [("{}", -1), ("{}", 1100), ('{"srp":null}', 2**31 - 1)]
    universities = [generator.university() for _ in range(400)]
    return {
        "stored_notices": stored_notices,
        "notice_pages": pages,
        "upload_payloads": uploads,
        "notice_patches": generator.requests(900),
        "notice_deletions": generator.requests(200),
        "saved_filters": [
            {"filter_id": i, "filter_json": filter_json, "max_rows": n}
            for i, (filter_json, n) in enumerate(filters)
        ],
        "university_responses": responses,
        "universities": universities + universities[:30],
    }
