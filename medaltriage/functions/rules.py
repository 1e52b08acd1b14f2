"""Rule tables: categories, intents, stop words, vocabulary and question routes.

Rules test substrings of lower-cased text, not whole words ("stable" contains
"table"), and the first matching rule wins.  Every table is an argument of the
operators that use it, so a team can extend the rules without code changes.
"""

# Chunk categories, in priority order: (category, substrings); 'General' otherwise.
CHUNK_CATEGORY_RULES = [
    ("Troubleshooting", ["error", "fail", "exception"]),
    ("Tables", ["schema", "table", "column"]),
    ("Pipeline", ["pipeline", "layer", "bronze", "silver", "gold"]),
]
DEFAULT_CATEGORY = "General"

# Question intents, in priority order: (intent, substrings); 'general' otherwise.
# 'data quality' sits in both dlt_expectations and data_quality; the first wins.
INTENT_RULES = [
    ("pipeline_overview", ["explain pipeline", "what is this pipeline", "what is the pipeline",
                           "pipeline overview", "pipeline architecture", "pipeline structure",
                           "pipeline flow", "pipeline layers", "how does pipeline work"]),
    ("data_lineage", ["lineage", "upstream", "downstream", "dependency", "data flow"]),
    ("dlt_expectations", ["dlt", "expectation", "expect_or_drop", "expect_or_fail",
                          "data quality", "quality check", "validation"]),
    ("data_quality", ["quality score", "quality metrics", "quality dashboard",
                      "quality summary", "filter rate", "how many filtered", "data health",
                      "pipeline health", "data quality"]),
    ("common_errors", ["common error", "common issue", "common problem", "frequent error",
                       "typical error", "most common"]),
    ("specific_error", ["error", "fail", "issue", "problem", "bug", "broken", "wrong",
                        "happened"]),
    ("documentation", ["how to", "how do", "how can", "explain ", "what is ", "what does",
                       "difference between", "best practice", "show me example"]),
]
# A question mentioning both of these words is also a specific_error question.
SPECIFIC_ERROR_ALL_OF = ["today", "what"]
DEFAULT_INTENT = "general"

# Stop words dropped from question keywords (tokens under three characters go anyway).
STOP_WORDS = ["are", "can", "does", "for", "happened", "how", "show", "tell", "that", "the",
              "these", "this", "those", "today", "was", "were", "what", "why"]
MIN_KEYWORD_LENGTH = 3
MAX_KEYWORDS = 5

# Domain terms looked for in retrieved chunks when deriving replacement keywords.
CORRECTION_VOCABULARY = ["bronze", "constraint", "customer_id", "drop", "error", "expectation",
                         "failure", "gold", "invalid", "missing", "null", "order_id",
                         "pipeline", "quality", "silver", "validation"]

# Routes: intent -> (document query, or None for the question's own keywords;
# prefix put before the keywords; chunks to fetch; table evidence; response type).
ROUTES = [
    ("pipeline_overview", "pipeline architecture medallion bronze silver gold", None, 10,
     "none", "pipeline_overview"),
    ("data_lineage", "data lineage upstream downstream source bronze silver gold joins", None,
     15, "none", "data_lineage"),
    ("dlt_expectations", "expectation expect_or_drop expect_or_fail quality", None, 10,
     "none", "dlt_expectations"),
    ("data_quality", "data quality expectation filter rate", None, 10, "quality_metrics",
     "quality_analysis"),
    ("common_errors", "troubleshooting error common", None, 10, "common_errors",
     "error_analysis"),
    ("specific_error", None, "troubleshooting ", 10, "matched_errors", "error_analysis"),
    ("documentation", None, "", 10, "none", "general"),
    ("general", None, "", 10, "matched_errors", "general"),
]
# Document query used when a general question finds neither chunks nor errors.
GENERAL_FALLBACK_QUERY = "pipeline architecture troubleshooting"

# Quality bands by data quality score: (lowest score, band), highest first.
QUALITY_BANDS = [(95.0, "healthy"), (85.0, "warning")]
LOWEST_BAND = "critical"

# Order statuses a silver row may carry.
ALLOWED_ORDER_STATUSES = ["completed", "pending", "refunded"]

# Medallion layers that error statistics break out.
MEDALLION_LAYERS = ["bronze", "silver", "gold"]

# Shipped fail rules of the silver orders table: (rule name, SQL predicate).
SHIPPED_ORDER_RULES = [
    ("valid_amount", "amount > 0"),
    ("valid_customer", "customer_id IS NOT NULL"),
]

EXPECTATION_VIOLATION_PREFIX = "EXPECTATION_VIOLATION_"
DEFAULT_SOLUTION = "Under investigation"
