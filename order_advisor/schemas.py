"""Declared schemas of the input feeds, as the feeds name their columns.

Readers apply these schemas instead of inferring types, so a changed feed fails
loudly instead of silently turning codes into strings or dropping leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_C4 = T.DecimalType(18, 4)
_C2 = T.DecimalType(18, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SALES_FEED = _struct(
    ("id_cliente", _S),
    ("id_sucursal", _S),
    ("id_producto", _S),
    ("fecha_liquidacion", _S),
    ("cod_ruta", _I),
    ("cod_modulo", _I),
    ("cod_zona", _S),
    ("cant_cajafisicavta", _C4),
    ("cant_cajaunitvta", _C4),
    ("imp_netovta", _C2),
    ("cod_compania", _I),
    ("desc_compania", _S),
    ("cod_sucursal", _I),
    ("desc_sucursal", _S),
    ("cod_pais", _S),
    ("fecha_creacion_cliente", _L),
    ("cod_cliente", _L),
    ("desc_marca", _S),
    ("desc_formato", _S),
    ("desc_categoria", _S),
    ("cod_giro", _S),
    ("cod_subgiro", _S),
    ("desc_giro", _S),
    ("desc_subgiro", _S),
    ("fecha_proceso", _I),
)

VISIT_PLAN = _struct(
    ("compania__c", _I),
    ("sucursal__c", _I),
    ("codigo_cliente__c", _L),
    ("codigo_canal__c", _I),
    ("cod_ruta", _I),
    ("cod_modulo", _I),
    ("dias_de_visita__c", _S),
    ("periodo_de_visita__c", _S),
    ("ultima_visita", _S),
    ("eje_potencial__c", _S),
    ("personalizacion", _S),
)

PRODUCT_MASTER = _struct(
    ("cod_articulo_magic", _I),
    ("desc_articulo", _S),
    ("estado", _S),
    ("instancia", _S),
)

CUSTOMER_SEGMENTS = _struct(("id_cliente", _S), ("new_segment", _S))

ASSORTMENT = _struct(("cod_compania", _I), ("cod_cliente", _L), ("cod_articulo_magic", _I))

BRANCH_STOCK = _struct(
    ("Fecha", _S),
    ("Database", _S),
    ("cod_compania", _I),
    ("cod_sucursal", _I),
    ("cod_articulo_magic", _I),
    ("stock_cf", _C4),
)

STOCKOUTS = _struct(
    ("id_pais", _S),
    ("id_periodo", _S),
    ("id_sucursal", _I),
    ("id_articulo", _I),
    ("fecha_inventario", T.DateType()),
    ("cant_cajaunitaria", _C4),
)

SKU_ALLOWLIST = _struct(("COD_SKUS", _I))

ORDER_HISTORY = _struct(
    ("Pais", _S),
    ("Compania", _S),
    ("Sucursal", _S),
    ("Cliente", _S),
    ("Modulo", _I),
    ("Producto", _I),
    ("Cajas", _I),
    ("Unidades", _I),
    ("Fecha", _S),
    ("source_file", _S),
)

INPUT_MANIFEST = _struct(("Key", _S), ("Size", _L), ("LastModified", T.TimestampType()))

# The nine columns of the order file, in the order the downstream system expects.
ORDER_LINE = _struct(
    ("Pais", _S),
    ("Compania", _S),
    ("Sucursal", _S),
    ("Cliente", _S),
    ("Modulo", _I),
    ("Producto", _I),
    ("Cajas", _I),
    ("Unidades", _I),
    ("Fecha", T.DateType()),
)

FEEDS = {
    "sales_feed": SALES_FEED,
    "sales_updates": SALES_FEED,
    "visit_plan": VISIT_PLAN,
    "product_master": PRODUCT_MASTER,
    "customer_segments": CUSTOMER_SEGMENTS,
    "assortment": ASSORTMENT,
    "branch_stock": BRANCH_STOCK,
    "stockouts": STOCKOUTS,
    "sku_allowlist": SKU_ALLOWLIST,
    "order_history": ORDER_HISTORY,
    "input_manifest": INPUT_MANIFEST,
}
