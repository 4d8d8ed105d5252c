"""IRIs the holdings jobs depend on.

These are fixed names from public vocabularies (RDF, XML Schema, the FIBO and
LCC finance ontologies) and from the custodian's own ontology.  They are
written out in full so that a reader can grep for them.
"""

# RDF and XML Schema.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"
RDF_TYPE = RDF + "type"
XSD_STRING = XSD + "string"
RDF_LANG_STRING = RDF + "langString"
XSD_DECIMAL = XSD + "decimal"
XSD_DATETIME = XSD + "dateTime"
XSD_INTEGER = XSD + "integer"
XSD_BOOLEAN = XSD + "boolean"
XSD_DOUBLE = XSD + "double"

# Namespaces of the finance vocabularies used by the feed.
FIBO_CIV = "https://spec.edmcouncil.org/fibo/ontology/SEC/Funds/CollectiveInvestmentVehicles/"
FIBO_ARR = "https://spec.edmcouncil.org/fibo/ontology/FND/Arrangements/Arrangements/"
FIBO_OWN = "https://spec.edmcouncil.org/fibo/ontology/FND/OwnershipAndControl/Ownership/"
FIBO_EQ = "https://spec.edmcouncil.org/fibo/ontology/SEC/Equities/EquityInstruments/"
FIBO_IP = "https://spec.edmcouncil.org/fibo/ontology/FBC/FinancialInstruments/InstrumentPricing/"
FIBO_CUR = "https://spec.edmcouncil.org/fibo/ontology/FND/Accounting/CurrencyAmount/"
FIBO_FD = "https://spec.edmcouncil.org/fibo/ontology/FND/DatesAndTimes/FinancialDates/"
FIBO_AST = "https://spec.edmcouncil.org/fibo/ontology/SEC/Securities/SecurityAssets/"
FIBO_ISS = "https://spec.edmcouncil.org/fibo/ontology/SEC/Securities/SecuritiesIssuance/"
FIBO_FI = "https://spec.edmcouncil.org/fibo/ontology/FBC/FinancialInstruments/FinancialInstruments/"
FIBO_CLS = "https://spec.edmcouncil.org/fibo/ontology/FND/Arrangements/ClassificationSchemes/"
FIBO_RT = "https://spec.edmcouncil.org/fibo/ontology/FND/Arrangements/Ratings/"
FIBO_REL = "https://spec.edmcouncil.org/fibo/ontology/FND/Relations/Relations/"
LCC_LR = "https://www.omg.org/spec/LCC/Languages/LanguageRepresentation/"
LCC_CR = "https://www.omg.org/spec/LCC/Countries/CountryRepresentation/"

# The custodian's ontology.
HX = "https://ontology.holdings.example/"
HX_PRT = HX + "PRT/"
HX_CMN = HX + "CMN/"

# Classes and properties of the holdings graph.
FUND_PORTFOLIO = FIBO_CIV + "FundPortfolio"
HAS_CONSTITUENT = FIBO_ARR + "hasConstituent"
IS_CONSTITUENT_OF = FIBO_ARR + "isConstituentOf"
HAS_TAG = LCC_LR + "hasTag"

HAS_POSITION_VALUATION = HX_PRT + "hasPositionValuation"
IS_POSITION_VALUATION_FOR = HX_PRT + "isPositionValuationFor"
HAS_POSITION_VALUATION_CHANGE = HX_PRT + "hasPositionValuationChange"
IS_POSITION_VALUATION_CHANGE_FOR = HX_PRT + "isPositionValuationChangeFor"
HAS_COST_VALUATION = HX_PRT + "hasCostValuation"
HAS_NAV_DATETIME = HX_PRT + "hasNAVDateTime"
HAS_TEMPORAL_VERSION = HX + "hasTemporalVersion"

MARKET_VALUE_BASE = HX_CMN + "MarketValueBaseCurrency"
MARKET_VALUE_LOCAL = HX_CMN + "MarketValueLocalCurrency"
COST_VALUE_BASE = HX_CMN + "CostValueBaseCurrency"

INDICATES_NUMBER_OF_SHARES = FIBO_EQ + "indicatesNumberOfShares"
HAS_PRICE_DETERMINATION_METHOD = FIBO_IP + "hasPriceDeterminationMethod"
OFFICIAL_CLOSING_PRICE = FIBO_IP + "OfficialClosingPrice"
HAS_PRICE = FIBO_CUR + "hasPrice"
HAS_AMOUNT = FIBO_CUR + "hasAmount"
HAS_CURRENCY = FIBO_CUR + "hasCurrency"
HAS_OBSERVED_DATETIME = FIBO_FD + "hasObservedDateTime"
HAS_OWNED_ASSET = FIBO_OWN + "hasOwnedAsset"
# The feed states acquisition prices under a predicate whose local name is
# written twice; it is kept exactly as delivered.
HAS_ACQUISITION_PRICE = FIBO_AST + "hasAcquisitionPricehasAcquisitionPrice"
HAS_SHORT_NAME = FIBO_FI + "hasFinancialInstrumentShortName"
IS_ISSUED_BY = FIBO_ISS + "isIssuedBy"
HAS_COUNTRY_OF_RISK = LCC_CR + "hasCountryOfRisk"
IS_IDENTIFIED_BY = FIBO_REL + "isIdentifiedBy"
IS_CLASSIFIED_BY = FIBO_CLS + "isClassifiedBy"
HAS_RATING_SCORE = FIBO_RT + "hasRatingScore"

# Forward links and the inverse the feed states beside them.
INVERSE_PAIRS = (
    (HAS_CONSTITUENT, IS_CONSTITUENT_OF),
    (HAS_POSITION_VALUATION, IS_POSITION_VALUATION_FOR),
    (HAS_POSITION_VALUATION_CHANGE, IS_POSITION_VALUATION_CHANGE_FOR),
)

# Namespace under which price nodes that are not blank get their IRI.
PRICE_NAMESPACE = "https://custody.example.test/price/"

# Columns of the triple table.
TRIPLE_COLUMNS = ("batch", "s", "p", "o", "o_kind", "datatype", "lang")
