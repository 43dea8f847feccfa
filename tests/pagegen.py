"""Render made-up result pages with the site's page structure, for extraction tests.

The listings, brokers and links in these pages are invented for the tests.
"""

from html import escape

FIELDS = ("title", "rooms", "price", "type1", "type2", "location", "link", "broker_alt")


def _t(tbody, rows):
    inner = "".join(rows)
    return f"<table><tbody>{inner}</tbody></table>" if tbody else f"<table>{inner}</table>"


def _text(v, raw=False):
    return v if raw else escape(v, quote=False)


def card_html(card, tbody=False):
    """One card row; a field set to None leaves its element out."""
    title = card.get("title")
    link = card.get("link")
    a_attrs = f' href="{escape(link)}"' if link is not None else ""
    if title is not None or link is not None:
        span = f"<span>{_text(title, card.get('raw_title'))}</span>" if title is not None else ""
        row1 = f"<tr><td><a{a_attrs}><div>{span}</div></a></td></tr>"
    else:
        row1 = "<tr><td></td></tr>"
    rooms = card.get("rooms")
    div1 = f"<div><span>{_text(rooms)}</span></div>" if rooms is not None else "<div></div>"
    spans = ["<span>Precio:</span>"]
    price = card.get("price")
    spans.append(f"<span><font color=\"#c00\">{_text(price)}</font></span>" if price is not None else "<span></span>")
    spans.append("<span> </span>")
    type1, type2 = card.get("type1"), card.get("type2")
    if type1 is not None:
        spans.append(f"<span>{_text(type1)}</span>")
        if type2 is not None:
            spans.append(f"<span>{_text(type2)}</span>")
    div2 = "<div>" + "".join(spans) + "</div>"
    alt = card.get("broker_alt")
    logo = f'<center><a href="/b"><img src="/l.gif" alt="{escape(alt)}"></a></center>' if alt is not None else ""
    row2 = f"<tr><td>{div1}{div2}</td><td>{logo}</td></tr>"
    loc = card.get("location")
    row3 = f"<tr><td>\n   {_text(loc)}\n  </td></tr>" if loc is not None else ""
    inner = _t(tbody, [row1, row2, row3])
    return (
        '<tr><td><div class="dv-classified-row dv-classified-row-v2">'
        + _t(tbody, [f'<tr><td class="pic"><img src="data:image/png;base64,AAAA" alt="foto"></td><td>{inner}</td></tr>'])
        + "</div></td></tr>"
    )


def page_html(cards, *, tbody=False, next_href=None, sort_options=None, selected=None, with_listing=True,
              extra_rows=(), script=True):
    """A result page. ``cards`` maps (row_no, col_no) to a dict of fields; missing slots are left out.

    ``extra_rows`` adds (row_no, col_no) slots beyond row 15 (same card content as row 1).
    """
    options = sort_options or ["Relevancia", "Ultimos Publicados (Más Recientes Primeros)"]
    opts = "".join(
        f'<option value="{i}"{" selected" if selected == i else ""}>{escape(o)}</option>'
        for i, o in enumerate(options)
    )
    head = "<head><title>t</title>"
    if script:
        head += '<script>var s = "<div id=\\"listing\\"><table><tr><td>x</td></tr></table></div>";</script>'
    head += "<style>.x{}</style></head>"
    menu = f'<div>Ordenar: <select id="jumpMenu">{opts}</select></div>'
    columns = []
    for col in (1, 2):
        rows = []
        max_row = max([r for (r, c) in cards if c == col] + [r for (r, c) in extra_rows if c == col] + [0])
        for r in range(1, max_row + 1):
            if (r, col) in cards:
                rows.append(card_html(cards[(r, col)], tbody))
            elif (r, col) in extra_rows:
                rows.append(card_html({"title": "extra", "rooms": "", "price": "", "type1": "",
                                       "location": "", "link": "/x"}, tbody))
            else:
                rows.append("<tr><td>vacío</td></tr>")
        columns.append(_t(tbody, rows))
    grid = f"<div><div>Filtros</div><div>{columns[0]}<p>sep</p>{columns[1]}</div></div>"
    nav = "<td>&laquo;</td><td>P&aacute;gina</td>"
    nav += f'<td><div><a href="{escape(next_href)}">Siguiente</a></div></td>' if next_href is not None else "<td></td>"
    small = [_t(tbody, ["<tr><td>a</td></tr>"]) for _ in range(4)]
    outer_rows = [
        "<tr><td>Resultados</td></tr>",
        f"<tr><td>{grid}{''.join(small)}{_t(tbody, ['<tr>' + nav + '</tr>'])}</td></tr>",
    ]
    listing = f'<div id="listing">{_t(tbody, ["<tr><td>" + _t(tbody, outer_rows) + "</td></tr>"])}</div>'
    body = menu + (listing if with_listing else "<h1>Error 503</h1>")
    return f"<!DOCTYPE html><html>{head}<body>{body}<p>&copy; 2026</p></body></html>"
