"""Fixed vocabulary of the shipment and stock jobs.

These values must match the carriers' manifests, pages and the spreadsheet
workflow exactly, so they are written out literally here.
"""

from __future__ import annotations

# Canonical carrier names, as written into the ledger's carrier and company fields.
FEDEX = "FedEx"
CORREOS = "Correos de Chile"
STARKEN = "Starken"
CRUZ = "Cruz del Sur"
CARRIERS = (FEDEX, CORREOS, STARKEN, CRUZ)

# Default inbox folder of carrier manifests (one level, no subfolders).
MANIFEST_FOLDER = "manifiestos/entrada"

# Starken header sets in priority order; a row matches when every name is a whole cell.
STARKEN_HEADER_SETS = (
    ("DESTINATARIO", "ORDEN DE TRANSPORTE"),
    ("DESTINATARIO", "ORDEN TRANSPORTE"),
    ("DESTINATARIO", "NUMERO DE SEGUIMIENTO"),
)
# Substrings that pick the Starken key and consignee columns (leftmost heading wins).
STARKEN_KEY_WORDS = ("ORDEN", "NUMERO")
STARKEN_CONSIGNEE_WORD = "DESTINATARIO"

# Cruz del Sur header: exact whole-cell headings for key and consignee.
CRUZ_KEY_HEADING = "ORDEN TRANSPORTE"
CRUZ_CONSIGNEE_HEADING = "DESTINATARIO"

# Correos de Chile page header headings.
CORREOS_CONSIGNEE_HEADING = "DESTINATARIO"
CORREOS_REFERENCE_HEADING = "REFERENCIA"
CORREOS_KEY_HEADING = "SEGUIMIENTO"
# A Correos reference passes when it holds an F-<digits> code starting with this prefix.
CORREOS_REFERENCE_PREFIX = "36"

# FedEx keys: ASCII digits only, at least this long.
FEDEX_MIN_KEY_LENGTH = 8

# Keys that count as blank after strip and lower-case.
BLANK_KEYS = ("", "nan")

# Status texts written by the refresh.
FEDEX_LABELS = ("Situacion:", "Situación:")
FEDEX_DELIVERED_WORD = "ENTREGADA"
FEDEX_DELIVERED = "Entregada"
FEDEX_UNKNOWN = "No disponible"

CORREOS_STATUS_CLASS = "estado"
CORREOS_DELIVERED_WORD = "ENTREGADO"
CORREOS_DELIVERED = "Entregado"
CORREOS_NO_RECORD_WORD = "NO REGISTRA INFORMACI"
CORREOS_NO_RECORD_WORD_LEGACY = "NO REGISTRA INFORMACIÓN"
CORREOS_NO_RECORD = "No registra información"
CORREOS_UNKNOWN = "En tránsito o no disponible"

# Starken phrases in priority order (current rules), and the legacy list without the date label.
STARKEN_PHRASES = (
    "El envío ya fue entregado",
    "Entregado con fecha",
    "En tránsito",
    "En reparto",
    "En sucursal destino",
    "Recibido por Starken",
    "Solicitud de Envío Creado",
)
STARKEN_PHRASES_LEGACY = (
    "El envío ya fue entregado",
    "En tránsito",
    "En reparto",
    "En sucursal destino",
    "Recibido por Starken",
    "Solicitud de Envío Creado",
)
STARKEN_DATE_LABEL = "Entregado con fecha"
STARKEN_UNKNOWN = "No se detectó estado claro."

ERROR_PREFIX = "Error: "
ERROR_PREFIX_BROWSER = "Error Selenium: "

# Tracking page of a carrier (lower case, "-" for spaces) and key.
TRACKING_URL = "https://seguimiento.example/%s/%s"

CRUZ_MANUAL = "Requiere consulta manual"
UNDEFINED_STATUS = "Sin definir"

# Timeline line format and the override's time format.
TIMELINE_TIME_FORMAT = "dd/MM/yyyy HH:mm"

# Ledger export headings, in field order.
LEDGER_HEADINGS = (
    "Tipo",
    "Numero de Seguimiento/Orden",
    "Consignatario/Destinatario",
    "Compañía de Envío",
    "Referencia",
    "Estado",
)

# Purchases table headings and the stock workflow's fixed texts.
PURCHASE_CODE = "Código"
PURCHASE_PRODUCT = "Producto"
PURCHASE_QTY = "Pedido"
PURCHASE_ARRIVAL = "Fecha llegada"
PURCHASES_TABLE = "Compras"
ON_ORDER_MARK = "Sí"
NOTIFY_SUBJECT = "Flow Stock actualizado - %s"
NOTIFY_BODY = "Se procesaron %d productos desde %s."
# Recipient of the stock notifications unless a run names another.
DEFAULT_RECIPIENT = "bodega@example.com"

# Audit workbook note.
AUDIT_TABLE = "Tabla1"
AUDIT_HEADINGS = ("Fecha", "Usuario", "Nota")
AUDIT_NOTE = "Planilla creada automáticamente"
