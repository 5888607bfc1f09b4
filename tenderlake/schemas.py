"""Schemas for the input tables and the records in their JSON payloads."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING_ARRAY = ArrayType(STRING)

KEY = "numeroControlePNCP"
DOC_ID = "doc_id"
EXTRA = "extra_json"
# Optional hidden variant column that stores a document's parsed JSON alongside the raw text.
MEMBERS = "_members"
CNPJ = "orgaoEntidade.cnpj"
AGENCY_NAME = "orgaoEntidade.razaoSocial"
STATE = "unidadeOrgao.ufSigla"
MUNICIPALITY = "codigoMunicipioIbge"
DESCRIPTION = "objetoCompra"
VALUE = "valorTotalEstimado"
STATUS = "situacaoCompraNome"
LINK = "linkSistemaOrigem"
PUBLISHED = "dataPublicacaoPncp"
MODALITY = "codigoModalidadeContratacao"
DISPUTE_MODE = "codigoModoDisputa"


def build_struct(fields: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def get_types_by_path(schema: StructType) -> dict[str, DataType]:
    """Map each dotted field path to its data type, in schema order and including structs."""
    types_by_path = {}
    for name, data_type in get_field_types(schema).items():
        types_by_path[name] = data_type
        if isinstance(data_type, StructType):
            types_by_path |= {
                f"{name}.{path}": nested_type
                for path, nested_type in get_types_by_path(data_type).items()
            }
    return types_by_path


def get_leaf_paths(schema: StructType) -> list[str]:
    return [
        path
        for path, data_type in get_types_by_path(schema).items()
        if not isinstance(data_type, StructType)
    ]


# Notice fields stored as dedicated columns. Names match the notice API.
NOTICE = build_struct(
    {
        KEY: STRING,
        "orgaoEntidade": build_struct({"cnpj": STRING, "razaoSocial": STRING}),
        "unidadeOrgao": build_struct({"municipioNome": STRING, "ufSigla": STRING}),
        DESCRIPTION: STRING,
        VALUE: DOUBLE,
        "modalidadeNome": STRING,
        STATUS: STRING,
        LINK: STRING,
        PUBLISHED: STRING,
        MODALITY: INT,
        DISPUTE_MODE: INT,
        MUNICIPALITY: STRING,
    }
)


def build_envelope_schema(record_schema: StructType) -> StructType:
    """Build the schema of a notice API response whose records are read with ``record_schema``."""
    pagination_fields = dict.fromkeys(
        ["totalRegistros", "totalPaginas", "numeroPagina"], LONG
    )
    return build_struct({"data": ArrayType(record_schema)} | pagination_fields)


# Maps each refined-layer column to its source field in the notice.
REFINED_SOURCES = {
    "id": KEY,
    "entidade": AGENCY_NAME,
    "municipio": "unidadeOrgao.municipioNome",
    "uf": STATE,
    "descricao": DESCRIPTION,
    "valor": VALUE,
    "modalidade": "modalidadeNome",
    "status": STATUS,
    "linkOrigem": LINK,
    "data_publicacao": PUBLISHED,
}
REFINED = build_struct(
    {name: get_types_by_path(NOTICE)[path] for name, path in REFINED_SOURCES.items()}
)

# Fields retained from a university record. Names match the directory API.
UNIVERSITY_RECORD = build_struct(
    {
        "name": STRING,
        "country": STRING,
        "state-province": STRING,
        "web_pages": STRING_ARRAY,
        "domains": STRING_ARRAY,
    }
)

# Rejected-record schema shared by all jobs: source, rejection reason and raw content.
REJECTS = build_struct(
    {
        "source": STRING,
        "source_id": LONG,
        "pos": INT,
        "reason": STRING,
        "content": STRING,
    }
)

STORED_NOTICES = build_struct(
    {
        DOC_ID: LONG,
        "batch_id": LONG,
        "ingested_at": TIMESTAMP_NTZ,
        **get_field_types(NOTICE),
        EXTRA: STRING,
    }
)
NOTICE_PAGES = build_struct(
    {
        "page_id": LONG,
        "run_id": LONG,
        "fetched_at": TIMESTAMP_NTZ,
        "data_inicial": STRING,
        "data_final": STRING,
        "codigo_modalidade": INT,
        "codigo_modo_disputa": INT,
        "uf": STRING,
        "codigo_municipio_ibge": STRING,
        "pagina": INT,
        "tamanho_pagina": INT,
        "http_status": INT,
        "payload": STRING,
    }
)
UPLOAD_PAYLOADS = build_struct(
    {
        "upload_id": LONG,
        "received_at": TIMESTAMP_NTZ,
        "db_name": STRING,
        "collection_name": STRING,
        "payload": STRING,
    }
)
NOTICE_DELETIONS = build_struct(
    {"request_id": LONG, "requested_at": TIMESTAMP_NTZ, "notice_key": STRING}
)
NOTICE_PATCHES = build_struct({**get_field_types(NOTICE_DELETIONS), "new_data": STRING})
COLLECTION_CHANGES = build_struct(
    {
        "request_id": LONG,
        "requested_at": TIMESTAMP_NTZ,
        "db_name": STRING,
        "collection_name": STRING,
        "notice_key": STRING,
        "action": STRING,
        "new_data": STRING,
    }
)
SAVED_FILTERS = build_struct(
    {"filter_id": LONG, "filter_json": STRING, "max_rows": INT}
)
UNIVERSITY_RESPONSES = build_struct(
    {
        "response_id": LONG,
        "fetched_at": TIMESTAMP_NTZ,
        "asked_country": STRING,
        "http_status": INT,
        "payload": STRING,
    }
)
UNIVERSITIES = build_struct(
    {
        "name": STRING,
        "country": STRING,
        "state_province": STRING,
        "web_pages": STRING_ARRAY,
        "domains": STRING_ARRAY,
    }
)

TABLES = {
    "stored_notices": STORED_NOTICES,
    "notice_pages": NOTICE_PAGES,
    "upload_payloads": UPLOAD_PAYLOADS,
    "notice_patches": NOTICE_PATCHES,
    "notice_deletions": NOTICE_DELETIONS,
    "collection_changes": COLLECTION_CHANGES,
    "saved_filters": SAVED_FILTERS,
    "university_responses": UNIVERSITY_RESPONSES,
    "universities": UNIVERSITIES,
}
