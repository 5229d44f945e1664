"""Small edge-case test tables. All data is synthetic, including the malformed HTML and JSON."""

import base64
import math
import random
from datetime import datetime, timedelta
from itertools import count, cycle

# 30 minutes before daylight saving time starts in the test session's time zone.
START = datetime(2026, 3, 29, 1, 30)

RENT_TEXTS = [
    *(
        "$520.000",
        "$ 150.000",
        "$149.999",
        "$1.500.000",
        "$1.500.001",
        "$\xa0616.501",
        "$616.500",
        "$1.000",
    ),
    *(
        "$37.000\n-5%",
        "$450.000/mes",
        "$\n480,000",
        "UF 15",
        "Consultar",
        "٣٠٠٠٠٠",
        "$0",
        "",
        " \xa0\n",
        None,
    ),
]
PLACES = [
    *(
        "La Serena",
        "Centro, Coquimbo",
        "La Serena, Coquimbo",
        "  LA SERENA ",
        "coquimbo\t",
        "La\xa0Serena",
    ),
    *("ÑUÑOA", "", None),
]
COUNTS = ["2", " 1 ", "2+", "1 a 2", "-", "0", "2147483647", "2147483648", "", None]
TITLES = [
    "Depto con GIMNASIO",
    'Casa "sur", 45',
    "Quinchos\\y terraza\n80 mts",
    " Piso PET\xa0",
    "",
    "\u2003",
    None,
]
DESCRIPTIONS = [
    "m2 útiles, luego 70 metros. Sin piscina ni mascotas.",
    "ÁREAS VERDES, LAVANDERÍA y gym; 54,5\xa0m2",
    "Friendly, con lavanderi\u0301a y 99999999999 m2",
    "relleno " * 4000 + "quinchos y jardin con balcón",
    "",
    None,
]
FORMATS = [
    *(
        "Urinary Metabolic 12 kg 5,42 €/kg",
        "2,5 kg 8,00 €/kg",
        "J/D 12 Kg",
        "12 x 400 g",
        "400 g 9,50 €/kg",
    ),
    *(
        "Microbiome 800GR 1.00",
        "Sensitive 3\xa0kg 1.01",
        "ATOPIC 0 kg 50,00",
        "7, kg 50,01",
        "0,99",
        "",
        None,
    ),
]
SHOP_PRICES = [
    "54.99",
    "54,99 €",
    "1.234,56 €",
    " 49000\xa0",
    "0.0",
    "-3",
    "+.5",
    "5.",
    "1e3",
    "NaN",
    ".",
    "",
    None,
]
NAMES = [
    "Acme seco 2 kg",
    "acme &amp; Cía 400 g",
    "Sin nombre",
    "Zeta\xa0uno",
    " ",
    "",
    None,
]


def _element(tag, attributes, content):
    return "" if content is None else f"<{tag} {attributes}>{content}</{tag}>"


def _element_with_class(class_name, content, tag="div"):
    return _element(tag, f'class="{class_name}"', content)


def _attribute(name, value):
    return "" if value is None else f" {name}='{value}'"


def _classifieds_card(pick):
    href = pick(
        [f"/aviso/{n}" for n in range(8)]
        + ["../aviso/1", "/aviso/2?a=1&amp;b=2", "", None]
    )
    icons = [
        pick(["#bed", "#bath", "#parking", "#bath#bed", "#resize"])
        for _ in range(pick(range(5)))
    ]
    items = [
        f'<li class=d3-ad-tile__details-item><svg><use href="{i}"/></svg>{pick(COUNTS) or ""}'
        for i in icons
    ]
    title = _element_with_class(
        "d3-ad-tile__title", pick(TITLES[:4] * 3 + TITLES), "span"
    )
    parts = [
        _element(
            pick("aaaaAb"),
            "class=d3-ad-tile__description" + _attribute("href", href),
            title,
        ),
        _element_with_class("d3-ad-tile__price", pick(RENT_TEXTS)),
        _element_with_class("d3-ad-tile__location", pick(PLACES)),
        _element_with_class(
            "d3-ad-tile__seller",
            pick(
                ["<span>Ana, S.A.</span><span>Pro</span>", "<span></span>", "x", None]
            ),
        ),
        _element_with_class(
            "d3-ad-tile__short-description",
            pick(['dice "hola",\nfin\\', "a&#13;\nb", "#1", "", None]),
        ),
        f"<ul>{''.join(items)}</ul>",
    ]
    return _element_with_class("nuevo d3-ad-tile__content", "".join(parts))


def _aggregator_card(pick):
    paths = [
        b"/ficha/1",
        b"/ficha/\xff2",
        "/ficha/ñ\ufffd🌊".encode(),
        b"/f\xe2\x82icha/3",
        b"javascript:void(0)",
    ]
    destination = pick(
        [base64.b64encode(path).decode() for path in paths]
        + ["L2E", "a", "L2E=L2E=", "¿?", "", None]
    )
    attributes = _attribute(
        "data-listingid", pick(["1", "2", "3", "", None])
    ) + _attribute("data-clickdestination", destination)
    specs = pick(
        [
            "2 DORMITORIOS 1\xa0ba&ntilde;o 94,5 m&sup2;",
            "3dormitorio 60 mts",
            "99999999999 m2",
            "",
        ]
    )
    content = f"{_element_with_class('price__actual', pick(RENT_TEXTS), 'span')} {pick(PLACES)} {specs}"
    return _element(
        pick(["article"] * 5 + ["div"]),
        f"class='listing listing-card'{attributes}",
        content,
    )


def _portal_card(pick):
    href = pick(
        [
            f"/ARR-{n}{suffix}"
            for n in range(9)
            for suffix in ("", "?pos=1#a", "#ver?foto=2")
        ]
        + [None]
    )
    price = pick(
        [
            _element_with_class("poly-price__current", pick(RENT_TEXTS)) + " antes",
            pick(RENT_TEXTS),
        ]
    )
    specs = pick(
        [
            "<li>2 dormitorios<li>1 baño<li>54,5 m²",
            "<li>1 a 3 dorms.</li><li>2\xa0baños</li>",
            "3 Dorm",
            None,
        ]
    )
    parts = [
        _element(
            "a",
            _attribute("href", href),
            _element_with_class("poly-component__title", pick(TITLES), "span"),
        ),
        _element_with_class("poly-component__price", price),
        _element_with_class("poly-component__attributes-list", specs, "ul"),
        _element_with_class("poly-component__location", pick(PLACES), "span"),
    ]
    return f"<ol><li class='ui-search-layout__item'>{''.join(parts)}</ol>"


def _storefront_card(pick):
    card_json = pick(
        [
            '{"id": "A1"}',
            '{"id": 77}',
            '{"id": ""}',
            '{"id": null}',
            '{"x": {"id": 1}}',
            '{"id": "A2"',
            '{"id": 1} x',
            None,
        ]
    )
    attributes = _attribute("data-product-card-data", card_json) + _attribute(
        "data-itemid", pick(["I1", "Sin ID", "", None])
    )
    name = pick(NAMES)
    brand = _element_with_class(
        "isk-product-card__headline-brand", pick(["Acme", "", None]), "span"
    )
    parts = [
        pick(["<a href='/p/seco-U9.html'></a>", "<a href=ficha></a>", "<a></a>", ""]),
        _element_with_class(
            "isk-product-card__headline",
            name and brand + pick([name, f"<em>{name}</em>", f"{name}<br>"]),
            "h2",
        ),
        _element(
            "div",
            "class=isk-product-card__price"
            + _attribute("data-min-price", pick(SHOP_PRICES)),
            "",
        ),
        _element_with_class("price-value", pick(SHOP_PRICES)),
        _element_with_class(
            pick(["isk-product-card__pum", "isk-product-card__options"]), pick(FORMATS)
        ),
        _element(
            "i",
            pick(["class=isk-reviews", ""])
            + _attribute("data-rating", pick(["4.5", "", None])),
            "",
        ),
        _element_with_class(
            "isk-product-card__reviews-total", pick(["( 1.234 )", "()", None])
        ),
    ]
    return _element(
        pick(["div", "div", "section"]),
        f"class=isk-product-card{attributes}",
        "".join(parts),
    )


def _shared_layout_card(pick):
    rating_attr = pick(
        [
            "class=ProductCard_productRating__1",
            "class=StarRating",
            "data-zta=rating-link",
            "class=rating",
        ]
    )
    parts = [
        _element_with_class("ProductCard_productTitle__q7", pick(NAMES), "span"),
        _element_with_class("ProductCard_productDesc__m2", pick(FORMATS), "p"),
        _element(
            "div", rating_attr, pick(["4,5 de 5", "Nota: 4. (3)", "Sin valorar", None])
        ),
        _element_with_class(
            pick(["a_priceBlock", "finalPrice", "z-price", "b_PriceBlock"]),
            pick([*SHOP_PRICES, "9,5 € 8,5 €"]),
        ),
    ]
    return _element_with_class("ProductCard_productCard__k3", "".join(parts))


def _search_result(pick):
    reviews_attr = pick(
        [
            "aria-label='9 valoraciones'",
            "class='s-underline-text a-size-base'",
            "class=a-size-base",
        ]
    )
    parts = [
        _element("H2", "", pick(NAMES)),
        _element_with_class(
            "a-price-whole",
            pick(["24<span>,</span>", "1.299,", "100", "101", "ver", "", None]),
            "span",
        ),
        _element_with_class("a-price-fraction", pick(["99", "", None]), "span"),
        _element_with_class(
            "a-icon-alt", pick(["4,8 de 5", "4,5,1\xa0de 5", "", None]), "span"
        ),
        _element("span", reviews_attr, pick(["(1.234)", "ninguna", "", None])),
    ]
    return _element("div", "data-component-type=s-search-result", "".join(parts))


def _box(pick):
    parts = [
        _element_with_class("prod-name--title", pick(NAMES)),
        _element_with_class("prod-name--brand", pick(["Acme ", "", None])),
        _element_with_class("old-price", "99,99"),
        _element_with_class(
            pick(["price", "prod_box--price", "current-price"]), pick(SHOP_PRICES)
        ),
        _element("i", _attribute("data-rating", pick(["3.6", "", None])), ""),
        _element_with_class(
            "reviews-count", pick(["38 opiniones", "sin opiniones", None])
        ),
    ]
    return f"<ul><LI CLASS=prod_box>{''.join(parts)}</ul>"


def _product_tile(pick):
    price = _element(
        "span",
        "class=value" + _attribute("content", pick(["49000", "", None])),
        pick(["$09.990", "-", None]),
    )
    rating = _element(
        "i", "class=rating-stars" + _attribute("data-rating", pick(["4", "", None])), ""
    )
    parts = [
        _element_with_class("text-base bold", pick(NAMES), "H2"),
        _element_with_class(pick(["sales", "list"]), price, "span"),
        _element_with_class("tile-ratings", rating),
    ]
    return _element_with_class("product-tile", "".join(parts))


def _book(pick):
    price = pick(["£1,045.17", "&pound; 0", "-£2.", "Â£18.89", "n/a", "1e3", "", None])
    title = _element(
        "h3",
        "",
        _element("a", _attribute("title", pick(NAMES)), pick(["t", "t", None])),
    )
    price_html = "" if price is None else f"<p class=price_color>{price}\n<p>Disponible"
    return _element_with_class(
        "product_pod",
        title + _element_with_class("product_price", price_html),
        "article",
    )


CARD_FACTORIES = {
    "classifieds": _classifieds_card,
    "aggregator": _aggregator_card,
    "portal": _portal_card,
    "shop_a": _storefront_card,
    "shop_b": _storefront_card,
    "shop_c": _shared_layout_card,
    "shop_d": _search_result,
    "shop_e": _box,
    "shop_f": _shared_layout_card,
    "shop_g": _product_tile,
    "marketplace": _search_result,
    "bookshop": _book,
}


def _pager(href, disabled):
    """Return pagination markup for all site layouts, with every next-page link pointing to `href`."""
    return (
        f"<a class=pagination href=1>Primera</a><a class=pagination href='{href}'><b>Siguiente</b></a>"
        f"<ul><li class='next andes-pagination__button--next'><a href='{href}'>más</a></ul>"
        f"<span class='s-pagination-next {'s-pagination-disabled' * disabled}' href='{href}'></span>"
    )


def _result_pages(pick):
    for crawl_id, (site, make_card) in enumerate(CARD_FACTORIES.items()):
        for page_no in range(30 if site == "classifieds" else 9):
            cards = "\n".join(
                make_card(pick) for _ in range(45 if site == "classifieds" else 24)
            )
            unrendered_cards = (
                f"<!-- {make_card(pick)} --><script>'{make_card(pick)}'</script>"
            )
            pagination = _pager(
                f"{(page_no + 1) % 5}", disabled=(site, page_no) == ("shop_d", 2)
            )
            html = f"<html><body>{pagination}{unrendered_cards}<main>{cards}</main></body></html>"
            yield {
                "crawl_id": 99 if page_no == 8 else crawl_id,
                "site": "bulletin" if (site, page_no) == ("bookshop", 1) else site,
                "url": f"https://{site.replace('_', '-')}.example/lista/{page_no % 8}",
                "captured_at": START + timedelta(minutes=pick([0, 0, 20, 60, 3000])),
                "html": {
                    5: None,
                    6: pick(["", "<p>CAPTCHA", "Unusual Activity"]),
                    7: html[:-700],
                }.get(page_no, html),
            }


def _detail_pages(pick):
    spec_texts = [
        *(
            "Superficie total 54,5 m²",
            "Superficie total",
            "DORMITORIOS 3",
            "Dormitorios 0",
            "Baños y dormitorios 2",
        ),
        *(
            "Baños 99999999999",
            "Baños 1",
            "Estacionamientos 2",
            "Estacionamiento 0 si",
            "Estacionamientos 0",
        ),
        *(
            "Piscina y quincho S&iacute;",
            "Quincho SÍ",
            "Gimnasio No",
            "Terraza si",
            "Lavandería sí",
        ),
    ]
    for listing_id in [0] * 12 + list(range(8)):
        spec_rows = "".join(
            f"<tr class=andes-table__row><td>{pick(spec_texts)}</td></tr>"
            for _ in range(9)
        )
        notice = {
            2: "Publicación <b>finalizó</b>",
            3: "<script>'PUBLICACIÓN PAUSADA'</script>",
        }.get(listing_id, "")
        container_class = "x" if listing_id == 4 else "ui-pdp-collapsable__container"
        bodies = {
            "classifieds.example/aviso/": _element_with_class(
                "d3-property-about__text", DESCRIPTIONS[listing_id % 6]
            ),
            "aggregator.example/ficha/": "Pis<b>cina</b> LAVANDERÍA<script>gimnasio &amp;</script><!-- terraza -->",
            "aggregator.example/propiedad_id_": "estacionamiento<style>.quincho{}</style>",
            "portal.example/ARR-": notice
            + _element_with_class(container_class, f"<table>{spec_rows}</table>"),
        }
        for url_prefix, body in bodies.items():
            html = (
                f"<html><head><title>piscina</title></head><body> {body}</body></html>"
            )
            yield {
                "site": "bulletin" if listing_id == 1 else url_prefix.split(".")[0],
                "url": f"https://{url_prefix}{listing_id}",
                "captured_at": START
                + timedelta(
                    seconds=pick([-1, 0, 0, 1199.5, 2400, 3600, 3600.5, 4800, 7200])
                ),
                "html": None if listing_id == 7 else html,
            }


DOCUMENTS = [
    '{"item": "\\u00f1", "valor": 10.5, "categoria": "Ropa", "grupo": "a", "fecha_captura": "2026-03-29 02:30:00"}',
    '{"identificador": "Acme camisa", "valor": 10.1, "categoria": "Ropa", "fecha_captura": "2026-02-30 10:00:00"}',
    '{"identificador": "Acme", "valor": 10.3, "categoria": "Ropa", "fecha_captura": "2026-3-2 10:00:00"}',
    '{"identificador": "Abe x", "valor": 10.2, "categoria": "Ropa", "fecha_captura": "2026-03-02T10:00:00"}',
    '{"identificador": " Zeta", "valor": 1e3, "categoria": "Ropa", "grupo": 7, "fecha_captura": 20260302}',
    '{"identificador": "Baja", "valor": 5, "categoria": "Ropa"}',
    '{"item": 3, "identificador": "", "valor": 101, "categoria": "ropa ", "grupo": ""}',
    '{"item": null, "valor": -1, "extra": {"valor": 9, "item": "x"}, "Item": true, "lista": [1]}',
    '{"\\u0076alor": 0, "item": "clave con escape"}',
    *(
        f'{{"item": "x", "valor": {price}}}'
        for price in ('"£1,045.20 "', '"n/a"', '"1e3"', '""', "null", "true", "[1]")
    ),
    ' \n{"item": "sin precio"}\n',
    *(f'{{"unidades": {units}}}' for units in (*range(9), '"agotado"')),
    *("{}", "[]", '[{"item": "x"}]', '"texto"', "12", "null", "", None),
    *(
        '{"item": "cortado", "valor": 3',
        '{"valor": 1} resto',
        '{"valor": 1},{"valor": 2}',
        '{"valor": 1}]',
        "{'valor': 1}",
    ),
]

TITLED_PAGES = [
    "<TITLE> Uno &amp;amp; DOS\n</TITLE><title>otro</title>",
    "<!-- <title>no</title> --><script>'<title>no</title>'</script><title lang=es>sí</title>",
    *("<title></title>", "<title>sin cierre", "<p>sin título", "", None),
]


def _with_sequential_ids(id_column, rows):
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def build_edge_case_tables(seed=7):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_rows(num_rows, **choices):
        return [
            {column: pick(values) for column, values in choices.items()}
            for _ in range(num_rows)
        ]

    timestamps = [
        START + timedelta(hours=hours) for hours in (0, 1, 22, 23, 200, 201, 700)
    ]
    links = [
        "a",
        "a",
        "a",
        "a?x=1",
        "a#f?x",
        "A",
        "a/",
        "",
        "?",
        None,
        *(f"b{n}" for n in range(40)),
    ]
    records = generate_rows(
        400,
        site=["classifieds", "portal", "unknown"],
        captured_at=timestamps,
        loaded_at=[START + timedelta(weeks=weeks) for weeks in range(3)],
        title=TITLES,
        address=PLACES,
        price=[
            616500.0,
            616501.0,
            150000.0,
            1500000.0,
            1500001.0,
            1000.0,
            1001.0,
            0.0,
            math.nan,
            None,
        ],
        bedrooms=[0, 1, 2, None],
        link=links,
    )
    records = _with_sequential_ids("record_id", records)
    crawls = [
        {
            "crawl_id": i,
            "site": site,
            "team": f"equipo {i}",
            "category": category,
            "started_at": START,
        }
        | {
            "start_url": f"https://{site.replace('_', '-')}.example/lista/0",
            "first_page": first,
            "last_page": last,
        }
        for i, site, category, (first, last) in zip(
            count(),
            CARD_FACTORIES,
            cycle(["Ropa", None]),
            cycle([(1, 300), (1, 2), (0, 3), (5, 4), (1, 600)]),
        )
    ]
    sites = [
        {
            "site": site,
            "kind": "rental" if i < 3 else "other",
            "base_url": site,
            "paging": paging,
        }
        for i, site, paging in zip(
            count(), CARD_FACTORIES, cycle(["next", "amp_page", "offset", "page", "p"])
        )
    ]
    brands = ["Acme", "Acme", "acme", "Ñu", "Zeta", "\uff21", "🌊", "", None, None]
    invalid_values = [math.nan, math.inf, -math.inf, None]
    return {
        "sites": sites,
        "crawls": crawls,
        "result_pages": _with_sequential_ids("page_id", _result_pages(pick)),
        "detail_pages": _with_sequential_ids("detail_id", _detail_pages(pick)),
        "pages": _with_sequential_ids(
            "page_id",
            ({"url": pick(["u", None]), "html": html} for html in TITLED_PAGES),
        ),
        "listing_records": records + records[:60],
        "rental_ads": _with_sequential_ids(
            "ad_id",
            generate_rows(
                300,
                title=TITLES,
                price_text=RENT_TEXTS,
                address=PLACES,
                bedrooms_text=COUNTS,
                bathrooms_text=COUNTS,
                parking_text=COUNTS,
                description=DESCRIPTIONS,
                link=links,
                captured_at=timestamps,
            ),
        ),
        "catalog_docs": _with_sequential_ids(
            "doc_id", ({"doc": doc} for doc in DOCUMENTS * 2)
        ),
        "raw_products": _with_sequential_ids(
            "offer_id",
            generate_rows(
                400,
                shop=["shop_a", "shop_b", "shop_g"],
                sku=[
                    *(f"S{n}" for n in range(20)),
                    "Sin ID",
                    "Sin nombre",
                    "sin id",
                    "",
                    None,
                ],
                brand=brands,
                price_text=SHOP_PRICES,
                format_text=FORMATS,
                rating_text=["4.5", "4,5", "0", " 4.4\n", "4d", "", None],
                reviews_text=[
                    "12",
                    "1.234",
                    " +7 ",
                    "-1",
                    "2147483648",
                    "Consultar Web",
                    "",
                    None,
                ],
                currency=["EUR", "CLP", "clp", None],
                captured_at=timestamps,
            ),
        ),
        "product_metrics": _with_sequential_ids(
            "product_id",
            generate_rows(
                300,
                shop=["shop_a"],
                brand=brands,
                specialty=["Urinary", "Digestive", ""],
                price_kg=[rng.uniform(1, 30) for _ in range(40)]
                + [-0.0, 0.0, 900.0]
                + invalid_values,
                rating=[4.1] * 20 + invalid_values,
                reviews=[0, 0, 0, 3, 10, 30, 31, None],
                price=[rng.gauss(50, 20) for _ in range(30)] + invalid_values,
            ),
        ),
        "labelled_products": _with_sequential_ids(
            "example_id",
            [
                {
                    "brand_code": pick(range(4)),
                    "price_kg": rng.gauss(centre, 1),
                    "rating": 4.1,
                    "segment": segment,
                }
                | {
                    "reviews": round(rng.gauss(100 - 3 * centre, 5)),
                    "price": pick([9.5, 20.0] * 9 + [math.nan, math.inf]),
                }
                for segment, centre in [(-1, 3), (4, 15), (900, 28)] * 80
            ],
        ),
    }
