"""Pages with known main text, made up to train the extraction model.

The attribute ``y`` labels an element and what it holds: 1 for main text, 0 for
everything around it. Words stand for text of a typical length: each ``w`` is one.
"""

SHORT, LONG = "w w w", "w " * 40

PAGES = [
    f"""<body y=0><header class="site-header"><a href=#>{SHORT}</a></header><nav class=menu><ul><li><a href=#>w</a></li>
    <li><a href=#>w</a></li></ul></nav><main y=1><article><h1>{SHORT}</h1><p>{LONG}</p><p>{LONG}<a href=#>w</a></p>
    <h2>{SHORT}</h2><p>{SHORT}</p></article></main><aside y=0 class=sidebar><h3>{SHORT}</h3><ul><li><a href=#>{SHORT}</a></li></ul>
    </aside><footer y=0><p>{SHORT}</p></footer></body>""",
    f"""<body y=0><nav><ul><li><a href=#>w</a></li></ul></nav><div class=ad>{SHORT}</div><div class="ad banner advert promo
    sponsored">{LONG}</div><article y=1><h1>{SHORT}</h1><p><b>{LONG}</b></p><p>w</p><ul><li>{SHORT}</li><li>{SHORT}</li></ul>
    <blockquote><p>{LONG}</p></blockquote><div y=0 class="share social related"><a href=#>{SHORT}</a></div></article>
    <section y=0 class="comments" id=comments><h3>{SHORT}</h3><div class=comment><p>{LONG}</p></div>
    <div class="comment reply"><p>{SHORT}</p></div></section><footer>{LONG}</footer></body>""",
    f"""<body y=0><div class="cookie notice consent banner popup"><p>{LONG}</p><button>w</button></div><div class="header top">
    {SHORT}</div><div class="nav menu breadcrumb"><a href=#>w</a></div><div y=1 class="content post-body entry article main story text">
    <h1>{SHORT}</h1><p>{LONG}</p><p>{LONG}</p><pre>{SHORT}</pre><table><tr><td>w</td><td>w</td></tr></table><div>{LONG}</div></div>
    <form y=0 class="newsletter subscribe login search"><label>{SHORT}</label><p>{SHORT}</p><select><option>w</option></select></form>
    <div y=0 class="footer bottom copyright legal"><p>{LONG}</p></div></body>""",
    f"""<body y=0><header><h1>{SHORT}</h1><p>{SHORT}</p></header><div y=1><div><p>{LONG}</p><p>{LONG}</p><figure><figcaption>{SHORT}
    </figcaption></figure></div></div><div y=0 class="side widget tags"><p>{SHORT}</p><a href=#>{SHORT}</a></div>
    <ol y=0 class="comment-list replies discussion"><li class=comment><p>{LONG}</p></li></ol><footer><a href=#>w</a></footer></body>""",
]

#: Class names of blocks that are not main text, wherever they stand.
AROUND = ("ad ads advert advertisement banner promo sponsored sidebar side widget related share social notice cookie "
          "consent alert popup modal comment comments reply replies discussion menu nav breadcrumb pagination header "
          "footer copyright legal newsletter subscribe signup login search form tags").split()

PAGES += [
    f"""<body y=0><{main} y=1 class="{name}"><h1>{SHORT}</h1><p>{LONG}</p><div>{LONG}</div>
    <{tag} y=0 class="{word}"><p>{LONG}</p><div>{SHORT}</div></{tag}><p>{LONG}</p></{main}>
    <div y=0 class="{word}"><p>{LONG}</p></div></body>"""
    for word in AROUND
    for main, name, tag in (("article", "article", "div"), ("div", "content", "section"), ("main", "post", "aside"),
                            ("div", "main", "form"), ("article", "entry", "nav"))
]

#: What notices, footers and adverts say, also where no class name tells what they are.
SAID = ["© 2020 w w w", "copyright w w", "w w all rights reserved", "w w cookies w w w", "w w consent w w", "privacy policy w",
        "w terms of use w", "subscribe w w w w", "w newsletter w w", "sign up w w w", "w sign in w w", "advertisement", "sponsored w w w"]

PAGES += [
    f"""<body y=0><div y=1><h1>{SHORT}</h1><p>{LONG}{said}{LONG * 2}</p><p>{LONG}</p><p>{SHORT}</p></div>
    <div y=0><p>{said}</p></div><div y=0>{said}</div></body>"""
    for said in SAID
] * 6  # far more often than within the main text

# Within the main text, such words belong to it.
PAGES += [f"<body y=0><article y=1><p>{LONG}</p><p>{said}</p><p>{said}</p></article></body>" for said in SAID]
