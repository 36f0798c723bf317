"""Text patterns of the log and quote formats, as Java regular expressions.

``(?U)`` turns on Unicode character classes, so ``\\d`` matches any Unicode
decimal digit and ``\\s`` any Unicode white space (a no-break space included).
"""

# Record types that start a log record; any other line continues the record before it.
RECORD_TYPES = ("ORDER", "RESULT", "TRANSACTION", "RESPONSE")

# A record header: time, type, then the separator before the trace ID.
HEADER = (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} \| (?:"
          + "|".join(RECORD_TYPES) + r") \|")

# Zero-width cut in front of every header that starts a line (the LF stays
# with the text before it).
RECORD_CUT = r"(?U)(?<=\n)(?=" + HEADER + ")"

# The line feed in front of such a header.
HEADER_BREAK = r"(?U)\n(?=" + HEADER + ")"

# True when a text starts with a header.
STARTS_WITH_HEADER = r"(?U)^" + HEADER

# Number of a rotated log file, log_<n>.txt.
FILE_NUMBER = r"log_(\d+)\.txt"

# Field separator of a record: space, pipe, space.
FIELD_SEPARATOR = r" \| "

# Order details: action, SKU and quantity; the first match anywhere counts.
ORDER_DETAILS = r"(?U)(buy|sell)\s+(\S+)\s+(\d+)"

# The white space between these.
SPACES = r"(?U)\s+"

# The characters of Unicode white space, those that ``(?U)\s`` matches.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
               + "\u2028\u2029\u202f\u205f\u3000")

# Catalog codes: category, three capital letters, digits.
CATALOG_CODE = r"^(WINE|WHKY|BRBN)-[A-Z]{3}-[0-9]+\z"

# Catalog code prefix and the category name it implies.
CATEGORY_BY_PREFIX = {"WINE": "Wine", "WHKY": "Whisky", "BRBN": "Bourbon"}

# A booked TRANSACTION amount once 'USD ', blanks and commas are removed.
AMOUNT = r"^-?[0-9]+(\.[0-9]+)?\z"
