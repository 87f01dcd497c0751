"""Status and type codes stored in the collection desk and ledger tables."""


class JournalType:
    RECEIPT = 2
    DEBIT_NOTE = 6
    CREDIT_NOTE = 7


class JournalKind:
    """Journal labels used in the transaction log."""

    CREDIT_NOTE = "CN"
    RECEIPT = "RV"


class Side:
    DEBIT = 1
    CREDIT = 2


class JournalLine:
    """Reserved line numbers within a journal."""

    DEBIT_NOTE_RECEIVABLE = 1
    DEBIT_NOTE_REVENUE = 2
    CREDIT_NOTE_PAYABLE = 1
    CREDIT_NOTE_TAX = 2
    CREDIT_NOTE_EXPENSE = 3
    RECEIPT_CASH = 1
    RECEIPT_RECEIVABLE = 2


class CollectionStatus:
    CREATED = 1
    POSTING = 2
    POSTED = 3
    NETTED = 5


class CollectionType:
    """Collection type codes. Quick collections have no type."""

    FULL = 1


class InvoiceStatus:
    OPEN = 0


class StagingFlag:
    RESET = 0
    PENDING = 1
    QUICK = 2
    DUPLICATE = 3


class RequestKind:
    UPLOAD = "upload"
    QUOTE = "quote"
    FIND = "find"
    REPROCESS = "reprocess"
    DELETE = "delete"
    QUEUE = "queue"


class Status:
    SUCCESS = "SUCCESS"
    ERROR = "ERROR"
    DUPLICATE = "DUPLICATE"
    PENDING = "PENDING"
    DELETED = "DELETED"
    NOT_FOUND = "NOT_FOUND"


class RowError:
    """Error codes for uploaded rows that are not queued."""

    BLANK_NUMBER = "BLANK_NUMBER"
    ALREADY_ACCEPTED = "ALREADY_ACCEPTED"


class RejectionReason:
    """Reasons a policy cannot be posted, in evaluation order."""

    ALREADY_PROCESSED = "ALREADY_PROCESSED"
    POLICY_NOT_FOUND = "POLICY_NOT_FOUND"
    POLICY_ID_MISSING = "POLICY_ID_MISSING"
    CUSTOMER_MISSING = "CUSTOMER_MISSING"
    CUSTOMER_UNKNOWN = "CUSTOMER_UNKNOWN"
    AGENT_UNKNOWN = "AGENT_UNKNOWN"
    RECEIVABLE_NOT_FOUND = "RECEIVABLE_NOT_FOUND"
    PREMIUM_MISSING = "PREMIUM_MISSING"
    COMMISSION_AGENT_MISSING = "COMMISSION_AGENT_MISSING"


class SkipReason:
    """Reasons commission is skipped when a policy is posted."""

    NO_RECEIVABLE = "NO_RECEIVABLE"
    NO_LINE_AGENT = "NO_LINE_AGENT"
    NO_COMMISSION = "NO_COMMISSION"
