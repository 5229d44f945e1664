"""Plain-Python reference implementations of the page extraction jobs, processing one page and one card at a time."""

import base64
import binascii
import json
import math
import re
from collections import defaultdict
from functools import cache
from statistics import fmean
from urllib.parse import urljoin

from tests.support.dom import Element, parse
from tests.support.tables import read_table_rows

MEASURES = (
    "area_m2 bedrooms bathrooms parking pool barbecue terrace gym laundry".split()
)
AMENITY_WORDS = {
    "pool": "piscina",
    "barbecue": "quincho|asador",
    "terrace": "terraza|balcon|balcón",
    "gym": "gimnasio|gym",
    "laundry": "lavanderia|lavandería|logia",
}
AMENITY_STEMS = dict(
    zip(AMENITY_WORDS, ["piscina", "quincho", "terraza", "gimnasio", "lavander"])
)
TILE = ".d3-ad-tile__content"
TILE_ANCHOR = "a.d3-ad-tile__description"
PORTAL_ITEM = ".ui-search-layout__item"
SEARCH_RESULT = "div[data-component-type=s-search-result]"


@cache
def _read_parsed_pages(folder, table):
    pages = read_table_rows(folder, table)
    for page in pages:
        page.dom = parse(page.html)
    return pages


def _pages(folder, site=None):
    pages = [
        page
        for page in _read_parsed_pages(folder, "result_pages")
        if site in (None, page.site)
    ]
    return sorted(pages, key=lambda page: (page.captured_at, page.page_id))


def _cards(folder, site, selector):
    for page in _pages(folder, site):
        for position, card in enumerate(page.dom.all(selector), 1):
            yield page, {"page_id": page.page_id, "card_pos": position}, card


def _latest_details(folder, site=None):
    pages = sorted(
        _read_parsed_pages(folder, "detail_pages"),
        key=lambda page: (page.captured_at, page.detail_id),
    )
    return {page.url: page for page in pages if site in (None, page.site)}


def _crawls(folder):
    return {crawl.crawl_id: crawl for crawl in read_table_rows(folder, "crawls")}


def _body(page, skip_tags=()):
    return (page.dom.first("body") or page.dom).content(skip_tags).lower().strip()


def _resolve_href(page, anchor):
    href = anchor and anchor.get("href")
    return None if href is None else urljoin(page.url, href)


def _strip_query_and_fragment(link):
    return link and re.split("[#?]", link)[0]


def _coalesce(value, default):
    return default if value is None else value


def _digits(text):
    return re.sub("[^0-9]", "", text or "")


def _parse_int(digits):
    return int(digits) if digits and int(digits) < 2**31 else 0


def _before(unit_pattern, text, space_pattern=r"\s"):
    match = re.search(f"([0-9]+){space_pattern}*(?:{unit_pattern})", text or "")
    return _parse_int(match and match[1])


def _parse_integer_price(text, *strip_tokens):
    for token in strip_tokens:
        text = (text or "").replace(token, "")
    return float(text) if re.fullmatch("[0-9]+", text.strip()) else 0.0


def _parse_decimal(text):
    return (
        float(text)
        if re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*", text or "")
        else None
    )


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def _rent_report(names, pairs):
    for key, prices in _group_by_key(pairs):
        label = f"${math.floor(fmean(prices) + 0.5):,}"
        yield dict(
            zip(names, key),
            listings=len(prices),
            avg_price=fmean(prices),
            price_label=label,
        )


def _valid_tiles(folder):
    for page, card_key, card in _cards(folder, "classifieds", TILE):
        title = card.text(".d3-ad-tile__title")
        price = card.text(".d3-ad-tile__price")
        if title and price and card.first(TILE_ANCHOR):
            yield page, dict(
                card_key, title=title, link=_resolve_href(page, card.first(TILE_ANCHOR))
            ), card, price


def extract_classified_listings(folder):
    details = _latest_details(folder)
    for page, row, card, price in _valid_tiles(folder):
        description = (
            details[row["link"]].dom.text(".d3-property-about__text")
            if row["link"] in details
            else None
        )
        if description is None:
            continue
        rooms = {"#bed": 0, "#bath": 0, "#parking": 0}
        for item in card.all(".d3-ad-tile__details-item"):
            markup = (
                str([element.attributes for element in item.descendants()])
                + item.text()
            )
            if icon := next((icon for icon in rooms if icon in markup), None):
                rooms[icon] = _parse_int(_digits(item.text()))
        text = f"{row['title']} {description}".lower()
        yield dict(
            row,
            captured_at=page.captured_at,
            address=_coalesce(card.text(".d3-ad-tile__location"), "Sin ubicación"),
            price=float(_digits(price) or 0),
            area_m2=_before("m2|mts|metros", text),
            bedrooms=rooms["#bed"],
            bathrooms=rooms["#bath"],
            parking=min(rooms["#parking"], 1),
            **{
                name: int(bool(re.search(pattern, text)))
                for name, pattern in AMENITY_WORDS.items()
            },
        )


def _aggregator_link(card):
    encoded = card.get("data-clickdestination")
    path = f"/propiedad_id_{card.get('data-listingid')}"
    if encoded:
        try:
            path = base64.b64decode(encoded, validate=True).decode("utf-8", "ignore")
        except (binascii.Error, ValueError):
            return None
    return None if "javascript" in path else f"https://aggregator.example{path}"


def extract_aggregator_listings(folder):
    details = _latest_details(folder)
    for page, card_key, card in _cards(folder, "aggregator", "article.listing-card"):
        text, link = card.text().lower(), _aggregator_link(card)
        city = next(
            (city for city in ("Coquimbo", "La Serena") if city.lower() in text), None
        )
        price = _parse_integer_price(card.text(".price__actual"), "$", "/mes", ".", ",")
        if card.get("data-listingid") and city and link and price:
            body = _body(details[link], ("script", "style")) if link in details else ""
            yield dict(
                card_key,
                captured_at=page.captured_at,
                link=link,
                title="Departamento",
                address=city,
                price=price,
                area_m2=_before("m2|m²|mts", text),
                bedrooms=_before("dormitorio", text),
                bathrooms=_before("baño", text),
                parking=int("estacionamiento" in body),
                **{name: int(stem in body) for name, stem in AMENITY_STEMS.items()},
            )


def _read_sheet(dom):
    for text in (row.text().lower() for row in dom.all(".andes-table__row")):
        number = next(
            (
                int(digits)
                for digits in re.findall("[0-9]+", text)[:1]
                if int(digits) < 2**31
            ),
            None,
        )
        matched = [
            name
            for name, label in zip(
                MEASURES, ["superficie total", "dormitorios", "baños"]
            )
            if label in text
        ]
        if matched:
            yield matched[0], number
        elif "estacionamiento" in text:
            yield "parking", number or (1 if re.search("s[ií]", text) else None)
        elif "sí" in text:
            yield from [
                (name, 1) for name, stem in AMENITY_STEMS.items() if stem in text
            ][:1]


def portal_spec_sheets(folder):
    for url, page in _latest_details(folder, "portal").items():
        row = dict.fromkeys(MEASURES, 0) | {"url": url, "detail_id": page.detail_id}
        if re.search("publicación (pausada|finaliz)", _body(page)):
            yield row | {"state": "inactive"}
        elif not page.dom.first(".ui-pdp-collapsable__container"):
            yield row | {"state": "unreadable"}
        else:
            yield row | {"state": "active"} | {
                name: n for name, n in _read_sheet(page.dom) if n is not None
            }


def _portal_price_text(card):
    return _coalesce(
        card.text(".poly-price__current"), card.text(".poly-component__price")
    )


def _portal_price(card):
    return _parse_integer_price(_portal_price_text(card), "$", ".", ",", "\n")


def extract_portal_listings(folder):
    specs_by_url = {
        specs["url"]: specs
        for specs in portal_spec_sheets(folder)
        if specs["state"] == "active"
    }
    for page, card_key, card in _cards(folder, "portal", PORTAL_ITEM):
        link, title = _strip_query_and_fragment(
            _resolve_href(page, card.first("a"))
        ), card.text(".poly-component__title")
        location = (card.text(".poly-component__location") or "").lower()
        city = next(
            (city for city in ("La Serena", "Coquimbo") if city.lower() in location),
            None,
        )
        if link and title is not None and city and _portal_price(card):
            measures = {
                name: specs_by_url.get(link, {}).get(name, 0) for name in MEASURES
            }
            price = _portal_price(card) if link in specs_by_url else 0.0
            yield dict(
                card_key,
                captured_at=page.captured_at,
                link=link,
                title=title,
                address=city,
                price=price,
                **measures,
            )


def _valid_portal_cards(folder):
    for page, card_key, card in _cards(folder, "portal", PORTAL_ITEM):
        if (title := card.text(".poly-component__title")) and _portal_price_text(card):
            yield page, dict(card_key, title=title, price=_portal_price(card)), card


def extract_portal_cards(folder):
    for page, row, card in _valid_portal_cards(folder):
        attributes = _coalesce(
            card.text(".poly-component__attributes-list"), "Sin datos"
        )
        address = _coalesce(
            card.text(".poly-component__location"), "Dirección no especificada"
        )
        units = {"bedrooms": "dorm", "bathrooms": "baño", "area_m2": "m²"}
        measures = {
            name: _before(unit, attributes, "[ \t-\r]") for name, unit in units.items()
        }
        yield dict(
            row,
            captured_at=page.captured_at,
            address=address,
            attributes=attributes,
            **measures,
        )


def preview_portal_cards(folder):
    cards = [
        (row["page_id"], (row, card))
        for _, row, card in _valid_portal_cards(folder)
        if row["card_pos"] <= 10
    ]
    for _, page_cards in _group_by_key(cards):
        for rank, (row, card) in enumerate(page_cards[:5], 1):
            yield dict(row, pick_no=rank, price_text=_portal_price_text(card))


def portal_room_report(folder):
    cards = [card for card in extract_portal_cards(folder) if card["price"] > 10000]
    pairs = [
        ((room, card[room]), card["price"])
        for card in cards
        for room in ("bedrooms", "bathrooms")
    ]
    return _rent_report(["feature", "amount"], pairs)


def rental_snapshot_from_pages(folder):
    extractors = {
        "classifieds": extract_classified_listings,
        "aggregator": extract_aggregator_listings,
        "portal": extract_portal_listings,
    }
    rows = [
        dict(row, site=site)
        for site, extract in extractors.items()
        for row in extract(folder)
    ]
    rows.sort(key=lambda row: (row["captured_at"], row["page_id"], row["card_pos"]))
    latest = {row["link"]: row for row in rows if row["price"] > 1000}
    return [
        dict(row, address=row["address"].lower().strip(" ")) for row in latest.values()
    ]


def amenity_study(folder):
    details, pairs = _latest_details(folder), []
    amenities = {**AMENITY_WORDS, "pets": "mascota|pet friendly"}
    del amenities["pool"]
    for _, row, card, price_text in _valid_tiles(folder):
        price, location = (
            float(_digits(price_text) or 0),
            card.text(".d3-ad-tile__location") or "",
        )
        city = next(
            (city for city in ("La Serena", "Coquimbo") if city in location), None
        )
        description = (
            details[row["link"]].dom.text(".d3-property-about__text")
            if row["link"] in details
            else None
        )
        text = f"{row['title']} {description or ''}".lower()
        if city and 150000 <= price <= 1500000:
            pairs += [
                ((city, name, int(bool(re.search(pattern, text)))), price)
                for name, pattern in amenities.items()
            ]
    return _rent_report(["city", "amenity", "present"], pairs)


def _empty_strings_to_none(row):
    return {name: None if value == "" else value for name, value in row.items()}


def export_classified_csv(folder):
    for _, row, card, price in _valid_tiles(folder):
        if card.first(".d3-ad-tile__location"):
            items = [item.text() for item in card.all(".d3-ad-tile__details-item")] + [
                "0"
            ] * 3
            row.update(
                zip(["bedrooms_text", "parking_text", "bathrooms_text"], items),
                price_text=price,
                price=_parse_integer_price(price, "$", "."),
                address=card.text(".d3-ad-tile__location"),
                seller=_coalesce(
                    card.text(".d3-ad-tile__seller span"),
                    "Particular / No especificado",
                ),
                description=_coalesce(
                    card.text(".d3-ad-tile__short-description"), "Sin descripción"
                ),
            )
            yield _empty_strings_to_none(row)


def export_card_values_csv(folder):
    for _, card_key, card in _cards(folder, None, ".product-tile"):
        if card.first("h2") and card.first(".sales"):
            yield _empty_strings_to_none(
                dict(
                    card_key,
                    name=card.text("h2"),
                    value_digits=_digits(card.text(".sales")),
                    status=1.0,
                )
            )


def _headline(card):
    headline = card.first(".isk-product-card__headline")
    if not headline:
        return "Sin nombre"
    last_child = headline.children[-1] if headline.children else ""
    return last_child.text() if isinstance(last_child, Element) else last_child.strip()


def _embedded_id(card):
    try:
        return str(_coalesce(json.loads(card.get("data-product-card-data"))["id"], ""))
    except (KeyError, TypeError, ValueError):
        return None


def _review_total(card):
    return (
        re.sub("[()]", "", card.text(".isk-product-card__reviews-total") or "").strip()
        or "0"
    )


def _normalize_price_text(text):
    return re.sub("[^0-9.,]", "", text or "").replace(",", ".", 1) or "0.0"


def _parse_shop_a_offer(page, card):
    url_sku = (
        (_resolve_href(page, card.first("a")) or "").split("-")[-1].replace(".html", "")
    )
    sku = _embedded_id(card) or card.get("data-itemid") or url_sku or "Sin ID"
    price = (
        card.attribute(".isk-product-card__price", "data-min-price")
        or card.text(".price-value")
        or "0.0"
    )
    options = card.text(".isk-product-card__options, .isk-product-card__pum") or ""
    rating = card.attribute(".isk-reviews, [data-rating]", "data-rating") or "0"
    brand = card.text(".isk-product-card__headline-brand") or "S/M"
    if price != "0.0" and sku != "Sin ID":
        return (
            sku,
            brand,
            price,
            f"{_headline(card)} {options}",
            rating,
            _review_total(card),
            "EUR",
        )
    return None


def _parse_shop_b_offer(page, card):
    sku = card.get("data-itemid") or _headline(card)
    price = card.attribute(".isk-product-card__price", "data-min-price") or "0.0"
    options = card.text(".isk-product-card__pum") or ""
    rating = card.attribute(".isk-reviews", "data-rating") or "0"
    brand = _coalesce(card.text(".isk-product-card__headline-brand"), "S/M")
    if price != "0.0" and sku != "Sin nombre":
        return (
            sku,
            brand,
            price,
            f"{_headline(card)} {options}",
            rating,
            _review_total(card),
            "EUR",
        )
    return None


def _build_shared_layout_shop(price, rating, brand, reviews):
    def parse_offer(page, card):
        sku = card.text("span[class*=ProductCard_productTitle]") or "Sin nombre"
        match = re.search("[0-9]+[.,]?[0-9]*", card.text(rating) or "")
        details = card.text("p[class*=ProductCard_productDesc]") or sku
        return (
            sku,
            brand,
            _normalize_price_text(card.text(price)),
            details,
            match[0] if match else "0",
            reviews,
            None,
        )

    return "div[class*=ProductCard_productCard]", parse_offer


def _parse_shop_d_offer(page, card):
    name = card.text("h2") or "Sin nombre"
    price = re.sub(
        "[^0-9.]",
        "",
        f"{card.text('.a-price-whole') or 0}.{card.text('.a-price-fraction') or 0}",
    )
    rating = (card.text(".a-icon-alt") or "0").split(" ")[0].replace(",", ".", 1)
    reviews = _digits(
        card.text("span[aria-label*=valoraciones], .a-size-base.s-underline-text")
        or "0"
    )
    return name, "D_Mascotas", price, name, rating, reviews, None


def _parse_shop_e_offer(page, card):
    name = card.text(".prod-name--title") or "Sin nombre"
    brand = card.text(".prod-name--brand") or "S/M"
    price = _normalize_price_text(card.text(".price, .prod_box--price, .current-price"))
    rating = card.attribute("[data-rating]", "data-rating") or "0"
    return (
        name,
        brand,
        price,
        name,
        rating,
        _digits(card.text(".reviews-count")) or "0",
        None,
    )


def _parse_shop_g_offer(page, card):
    name = card.text("h2.text-base") or None
    price_selector = "span.sales span.value"
    price = (
        card.attribute(price_selector, "content")
        or _digits(card.text(price_selector))
        or None
    )
    rating = card.attribute(".tile-ratings .rating-stars", "data-rating") or None
    return name, "Pendiente", price, name, rating, None, "CLP"


SHOPS = {
    "shop_a": (".isk-product-card", _parse_shop_a_offer),
    "shop_b": ("div.isk-product-card", _parse_shop_b_offer),
    "shop_c": _build_shared_layout_shop(
        "[class*=priceBlock], [class*=Price]",
        "[class*=ProductCard_productRating]",
        "C_Veterinary",
        "Consultar Web",
    ),
    "shop_d": (SEARCH_RESULT, _parse_shop_d_offer),
    "shop_e": ("li.prod_box", _parse_shop_e_offer),
    "shop_f": _build_shared_layout_shop(
        "[class*=price], [class*=PriceBlock]",
        "[class*=Rating], [data-zta=rating-link]",
        "F_Veterinary",
        "Ver en tienda",
    ),
    "shop_g": ("div.product-tile", _parse_shop_g_offer),
}


def _offers(folder, shops, excluded_columns=()):
    columns = (
        "sku brand price_text format_text rating_text reviews_text currency".split()
    )
    crawls = _crawls(folder)
    for shop in shops:
        selector, parse_offer = SHOPS[shop]
        for page, card_key, card in _cards(folder, shop, selector):
            if values := parse_offer(page, card):
                team = (
                    getattr(crawls.get(page.crawl_id), "team", None)
                    if shop == "shop_d"
                    else None
                )
                row = dict(
                    zip(columns, values),
                    **card_key,
                    shop=shop,
                    captured_at=page.captured_at,
                    team=team,
                )
                yield {
                    name: value
                    for name, value in row.items()
                    if name not in excluded_columns
                }


def extract_shop_a_products(folder):
    return _offers(folder, ["shop_a"], ["team"])


def extract_shop_b_products(folder):
    return _offers(folder, ["shop_b"], ["team"])


def extract_shop_c_and_f_products(folder):
    return _offers(folder, ["shop_c", "shop_f"], ["team", "currency"])


def extract_shop_d_products(folder):
    return _offers(folder, ["shop_d"], ["currency"])


def extract_shop_e_products(folder):
    return _offers(folder, ["shop_e"], ["team", "currency"])


def extract_shop_g_products(folder):
    return _offers(folder, ["shop_g"], ["team"])


def collect_shop_products(folder):
    return _offers(folder, SHOPS)


def _unit_price_usd(offer):
    price = _parse_decimal(offer["price_text"]) or 0
    text = offer["format_text"]
    match = re.search(r"([0-9]+[.,]?[0-9]*)\s*k?g", text, re.ASCII | re.IGNORECASE)
    weight_kg = (
        float(match[1].replace(",", "."))
        / (1000 if "g" in text and "kg" not in text else 1)
        if match
        else 0
    )
    return (
        price / (980 if offer["currency"] == "CLP" else 1) / weight_kg
        if price > 0 and weight_kg > 0
        else None
    )


def shop_unit_prices_from_pages(folder):
    offers = sorted(
        _offers(folder, SHOPS),
        key=lambda row: (row["captured_at"], row["page_id"], row["card_pos"]),
    )
    latest = {
        (o["shop"], o["sku"]): o
        for o in offers
        if o["sku"] not in (None, "", "Sin ID", "Sin nombre")
    }
    for (shop, brand), prices in _group_by_key(
        ((o["shop"], o["brand"]), _unit_price_usd(o)) for o in latest.values()
    ):
        valid_prices = [price for price in prices if price]
        avg_price = fmean(valid_prices) if valid_prices else None
        yield dict(
            shop=shop,
            brand=brand,
            products=len(prices),
            priced=len(valid_prices),
            avg_eur_per_kg=avg_price,
        )


def _page_metadata(page, crawls):
    crawl = crawls.get(page.crawl_id)
    return dict(
        category=crawl and crawl.category,
        team=crawl and crawl.team,
        captured_at=page.captured_at,
    )


def load_book_catalog(folder):
    crawls = _crawls(folder)
    for page, card_key, card in _cards(folder, "bookshop", ".product_pod"):
        if card.first("h3 a") and (text := card.text(".price_color")) is not None:
            price = _parse_decimal(re.sub("[£,]", "", text))
            row = dict(
                card_key,
                name=card.attribute("h3 a", "title"),
                price_text=text,
                price=price,
            )
            yield dict(
                row,
                outcome="rejected" if price is None else "loaded",
                **_page_metadata(page, crawls),
            )


def book_market_from_pages(folder):
    loaded = [book for book in load_book_catalog(folder) if book["outcome"] == "loaded"]
    for category, books in _group_by_key((book["category"], book) for book in loaded):
        prices = [book["price"] for book in books]
        named_prices = [book["price"] for book in books if book["name"] is not None]
        counts = dict(
            books=len(books),
            named_items=len(named_prices),
            valid_items=sum(p > 0 for p in named_prices),
        )
        yield dict(
            counts,
            category=category,
            avg_price=fmean(prices),
            min_price=min(prices),
            max_price=max(prices),
        )


def extract_marketplace_items(folder):
    crawls = _crawls(folder)
    for page, card_key, card in _cards(folder, "marketplace", SEARCH_RESULT):
        if card.first("h2") and (text := card.text(".a-price-whole")) is not None:
            price = _parse_integer_price(text, ".", ",")
            yield dict(
                card_key,
                name=card.text("h2"),
                price_text=text,
                price=price,
                **_page_metadata(page, crawls),
            )


def marketplace_brand_prices(folder):
    items = [item for item in extract_marketplace_items(folder) if item["price"] > 100]
    for brand, prices in _group_by_key(
        (item["name"].split(" ")[0], item["price"]) for item in items
    ):
        yield dict(brand=brand, products=len(prices), avg_price=fmean(prices))


def page_titles(folder):
    for page in _read_parsed_pages(folder, "pages"):
        title = page.dom.first("title")
        yield dict(
            page_id=page.page_id,
            url=page.url,
            title=(title and title.content()) or None,
        )


def select_element_text(folder):
    for page, card_key, element in _cards(folder, None, "div.product_price"):
        yield dict(
            page_id=page.page_id,
            match_pos=card_key["card_pos"],
            element_text=element.text(),
        )


def page_body_text(folder):
    for page in _read_parsed_pages(folder, "detail_pages"):
        texts = (
            (None, None)
            if page.html is None
            else (_body(page, ("script", "style")), _body(page))
        )
        yield dict(
            detail_id=page.detail_id,
            url=page.url,
            visible_text=texts[0],
            all_text=texts[1],
        )


def _find_next_link(site, dom):
    if site == "classifieds":
        anchors = dom.all("a[class*=next], a[class*=pagination]")
        return next(
            (a for a in anchors if "next" in a.get("class") or "Siguiente" in a.text()),
            None,
        )
    if site in ("shop_d", "marketplace"):
        next_button = dom.first(".s-pagination-next")
        return (
            None
            if next_button and next_button.matches(".s-pagination-disabled")
            else next_button
        )
    return dom.first(
        {"portal": ".andes-pagination__button--next a", "bookshop": "li.next a"}[site]
    )


def follow_next_links(folder):
    unvisited_pages = {(page.crawl_id, page.url): page for page in _pages(folder)}
    for crawl in _crawls(folder).values():
        if crawl.site in ("classifieds", "portal", "bookshop", "shop_d", "marketplace"):
            url, step = crawl.start_url, 1
            while step <= crawl.last_page and (
                page := unvisited_pages.pop((crawl.crawl_id, url), None)
            ):
                yield dict(
                    crawl_id=crawl.crawl_id, step=step, page_id=page.page_id, url=url
                )
                url = _resolve_href(page, _find_next_link(crawl.site, page.dom))
                step = step + 1


def extraction_yield(folder):
    selectors = {
        "classifieds": TILE,
        "portal": PORTAL_ITEM,
        "shop_a": SHOPS["shop_a"][0],
        "shop_b": SHOPS["shop_b"][0],
    }
    valid_rows = [
        row for _, row, *_ in (*_valid_tiles(folder), *_valid_portal_cards(folder))
    ]
    valid_card_page_ids = [
        row["page_id"] for row in (*valid_rows, *_offers(folder, ["shop_a", "shop_b"]))
    ]
    running_totals = defaultdict(int)
    for page in _pages(folder):
        if page.site in selectors:
            card_count = len(page.dom.all(selectors[page.site]))
            valid_count = valid_card_page_ids.count(page.page_id)
            running_totals[page.crawl_id] += valid_count
            row = dict(page_id=page.page_id, crawl_id=page.crawl_id, site=page.site)
            yield dict(
                row,
                detected=card_count,
                kept=valid_count,
                kept_so_far=running_totals[page.crawl_id],
            )


def first_valid_cards(folder):
    cards = [
        (page.crawl_id, dict(row, price_text=price))
        for page, row, _, price in _valid_tiles(folder)
    ]
    for crawl_id, rows in _group_by_key(cards):
        yield from (
            dict(row, crawl_id=crawl_id, pick_no=rank)
            for rank, row in enumerate(rows[:500], 1)
        )


def last_cards_reversed(folder):
    for _, cards in _group_by_key(
        (entry[0].page_id, entry) for entry in _cards(folder, "portal", PORTAL_ITEM)
    ):
        for rank, (page, card_key, card) in enumerate(cards[::-1][:20], 1):
            link = _strip_query_and_fragment(_resolve_href(page, card.first("a")))
            yield dict(
                card_key,
                pick_no=rank,
                title=card.text(".poly-component__title"),
                link=link,
            )


def stream_card_detail_match(folder):
    fetches = dict(
        _group_by_key(
            (page.url, page)
            for page in read_table_rows(folder, "detail_pages")
            if page.html is not None
        )
    )
    for page, card_key, card in _cards(folder, "classifieds", TILE):
        if (link := _resolve_href(page, card.first(TILE_ANCHOR))) is not None:
            delays = [
                ((d.captured_at - page.captured_at).total_seconds(), d.detail_id)
                for d in fetches.get(link, [])
            ]
            delay, detail_id = min(
                (pair for pair in delays if 0 <= pair[0] <= 3600), default=(None, None)
            )
            yield dict(
                card_key,
                link=link,
                detail_id=detail_id,
                wait_seconds=None if delay is None else int(delay),
            )
