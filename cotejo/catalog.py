"""Schemas for a delivery's 14 data tables, its 19 code lists and the submitted forms."""

from collections.abc import Iterable
from typing import NamedTuple

PERSON = "id_persona"
PACKAGE = "paquete_id"

SPARK_TYPE_BY_KIND = {
    "long": "bigint",
    "number": "double",
    "date": "date",
    "string": "string",
}


class Field(NamedTuple):
    """A column of a delivered file; ``kind`` is one of the keys of ``SPARK_TYPE_BY_KIND``."""

    name: str
    kind: str = "string"


def fields(spec: str) -> tuple[Field, ...]:
    """Parse a whitespace-separated list of ``name`` or ``name:kind`` entries into fields."""
    return tuple(Field(*field_spec.split(":")) for field_spec in spec.split())


def names(layout: Iterable[Field]) -> list[str]:
    return [field.name for field in layout]


def to_ddl(layout: Iterable[Field]) -> str:
    """Return the Spark DDL schema string for a layout; every column is nullable."""
    return ", ".join(
        f"{field.name} {SPARK_TYPE_BY_KIND[field.kind]}" for field in layout
    )


# Application form fields and their widths in a fixed-width submission.
FORM_FIELDS = fields("""
    tipo_ef nro_formulario apellido_orig nombre_orig fnac_orig:date sexo_origen tdoc_orig ndoc_orig
    pais_origen calle numero piso depto manzana torre tipo_dato_adic dato_adicional localidad
    cod_post municipio otro_municipio prov_orig telefono ocupacion descr_trabajo cod_actividad
    actividad local_actividad prov_actividad obra coop_proyecto cuit_orig resolucion campo1
    periodo_original prog montoprg montoredles
""")
FORM_WIDTHS = (
    15,
    9,
    50,
    50,
    8,
    1,
    2,
    10,
    20,
    40,
    6,
    5,
    5,
    5,
    5,
    20,
    20,
    30,
    8,
    20,
    20,
    30,
    30,
    50,
    50,
    15,
    50,
    50,
    30,
    50,
    50,
    11,
    5,
    70,
    6,
    2,
    12,
    12,
)

_PENSION_FIELDS = fields(
    "id_persona:long tbene base periodo_base ley_aplicada monto:number desc_bene"
)

# The columns of each data table, in file order.
DATA_TABLES = {
    "B00": (
        *fields("""
            id_persona:long qid:long base corte cuit:long tdoc ndoc:long sexo deno fnac monto prov
            periodo periodo_base periodo_act base_prov pasaporte
        """),
        *FORM_FIELDS,
        *fields("""
            monto_orig estado tipo_prestacion tipo_beneficiario canal_financiacion subprograma
        """),
    ),
    "DATOS": fields(
        "id_persona:long cuit:long tdoc ndoc:long deno sexo fnac:date grado_confiab"
    ),
    "EMBARCACIONES": fields("""
        id_persona:long base periodo_base matricula domicilio cod_postal localidad prov
        fec_inscripcion valuacion tipo_embarcacion
    """),
    "AERONAVES": fields("""
        id_persona:long base periodo_base provincia domicilio_part_soc localidad_part_soc matricula
        tipo01 valuacion
    """),
    "EMPLEO_DEPENDIENTE": fields("""
        id_persona:long sector tipo_empleo_publico base situacion_laboral periodo_base monto:number
        cuit_empleador deno_empleador
    """),
    "EMPLEO_INDEPENDIENTE": fields("id_persona:long base periodo_base categoria"),
    "FALLECIDOS": fields("""
        id_persona:long anio acta tomo folio seccional ffall anoacta imagen_tiff base
    """),
    "INMUEBLES": fields("""
        id_persona:long base periodo_base domicilio_fiscal calle numero piso apartamento cod_postal
        localidad departamento provincia nc_nomenclatura nc_partido nc_departamento nc_distrito
        nc_circunscripcion nc_seccion nc_fraccion nc_manzana nc_parcela nc_chacra nc_quinta nc_lote
        nc_unic_funcional fecha_inscripcion:date partida matricula
    """),
    "JUBILACIONES_PENSIONES": _PENSION_FIELDS,
    "PADRON_AUTOMOTORES": fields("""
        id_persona:long base periodo_base provincia dominio fecha_titu_desde calle numero piso depto
        cod_postal localidad fecha_inscripcion uso_vehiculo tipo_automotor_nac tipo_automotor_imp
    """),
    "PERSONAS_JURIDICAS": fields("""
        id_persona:long base periodo_base provincia fecha_ingreso fecha_egreso domicilio_acc
        calle_acc numero_acc piso_acc depto_acc cod_post_acc localidad_acc cod_loc_acc
        departamento_acc cod_departamento_acc tipo_soc deno_soc cuit_soc domicilio_soc calle_soc
        numero_soc piso_soc depto_soc cod_post_soc localidad_soc cod_localidad_soc departamento_soc
        cod_departamento_soc provincia_soc fecha_constitucion nro_legajo
    """),
    "PNC": _PENSION_FIELDS,
    "RUBPS": fields("id_persona:long tipo_prestacion base periodo_base monto:number"),
    "ASIGNACIONES": fields(
        "id_persona:long base periodo_base tipo_ben tipo_prestacion"
    ),
}

EMPLOYMENT_TABLE = "EMPLEO_DEPENDIENTE"
PENSIONS_TABLE = "JUBILACIONES_PENSIONES"
BENEFIT_TABLES = (PENSIONS_TABLE, "PNC", "RUBPS", "ASIGNACIONES")

# The numbers of the delivered code lists, which all have the same two columns.
_CODE_LIST_NUMBERS = (
    100,
    200,
    302,
    5249,
    5375,
    5396,
    5397,
    5399,
    5402,
    5406,
    5407,
    5411,
    5453,
    5501,
    5550,
    5588,
    5604,
    5605,
    5678,
)
CODE_LISTS = {
    f"TCA_{number}": fields("codigo descripcion") for number in _CODE_LIST_NUMBERS
}

# The code list used to look up descriptions for each coded column.
CODE_LIST_BY_COLUMN = {
    "base": "TCA_100",
    "provincia": "TCA_200",
    "tipo_prestacion": "TCA_5249",
}

TABLES = DATA_TABLES | CODE_LISTS

CODE_PAGE = "cp1252"
UNKNOWN_BIRTH_DATE = "1900-01-01"
